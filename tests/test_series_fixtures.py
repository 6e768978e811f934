"""Dense series, splits, differences, autocorrelation and ARIMA on small
hand-made series with known answers."""

import datetime as dt
import math

import numpy as np
import pytest

from stockpulse.operators import arima, series

D = dt.date.fromisoformat


def series_rows(spark, data):
    rows = [("B1", "P1", D(d), q) for d, q in data]
    return spark.createDataFrame(rows, "branch string, product_id string, date date, quantity int")


# Made-up sales of one product; two fall on one day.
DENSE = [("2023-05-03", 4), ("2023-05-03", 7), ("2023-06-11", 25), ("2023-06-30", 8), ("2023-07-02", 91)]
UNITS = {"2023-05-03": 11, "2023-06-11": 25, "2023-06-30": 8, "2023-07-02": 91}


def test_dense_series(spark):
    got = series.dense_daily(series_rows(spark, DENSE), "2023-05-01", "2023-07-10").orderBy("date").collect()
    assert [r.date for r in got] == [D("2023-05-01") + dt.timedelta(days=i) for i in range(71)]
    assert {r.date.isoformat(): r.y for r in got if r.y} == UNITS


def test_split_sums(spark):
    rows = series_rows(spark, DENSE + [("2023-07-05", 500), ("2023-09-01", 3)])
    got = series.train_test(rows, "2023-05-01", 45, 20).collect()
    train = [r for r in got if r.split == "train"]
    test = [r for r in got if r.split == "test"]
    assert len(train) == 45 and sum(r.y for r in train) == 36 and max(r.date for r in train) == D("2023-06-14")
    assert len(test) == 20 and sum(r.y for r in test) == 99 and max(r.date for r in test) == D("2023-07-04")


@pytest.mark.parametrize("window,horizon", [(-20, 30), (60, -10), (0, 5)])
def test_invalid_split(spark, window, horizon):
    with pytest.raises(ValueError):
        series.train_test(series_rows(spark, DENSE), "2023-05-01", window, horizon)


def test_calendar_rejects_reversed_range(spark):
    with pytest.raises(ValueError):
        series.dense_daily(series_rows(spark, DENSE), "2023-07-10", "2023-05-01")


def test_second_differences(spark):
    got = [r.value for r in series.differences(series_rows(spark, DENSE), "2023-05-01", "2023-05-10", 2)
           .orderBy("date").collect()]
    y = np.array([0, 0, 11, 0, 0, 0, 0, 0, 0, 0])
    assert got == list(np.diff(y, n=2))


def brute_acf(y, k):
    m = y.mean()
    return float(np.sum((y[:len(y) - k] - m) * (y[k:] - m)) / np.sum((y - m) ** 2))


def test_acf_and_pacf_match_direct_solutions(spark):
    rng = np.random.default_rng(3)
    vals = rng.poisson(2.0, 60)
    start = D("2001-01-01")
    data = [((start + dt.timedelta(days=i)).isoformat(), int(v)) for i, v in enumerate(vals) if v > 0]
    rows = series_rows(spark, data)
    dense = series.dense_daily(rows, "2001-01-01", "2001-03-01")
    days = series.series_days(rows, "2001-01-01", "2001-03-01")
    y = np.array([r.y for r in dense.orderBy("date").collect()], dtype=float)
    acf = {r.lag: r.acf for r in series.autocorrelation(days).collect()}
    for k in range(21):
        assert math.isclose(acf[k], brute_acf(y, k), rel_tol=1e-9, abs_tol=1e-12)
    pacf = {r.lag: r.pacf for r in series.partial_autocorrelation(days).collect()}
    r = np.array([brute_acf(y, k) for k in range(21)])
    for k in range(1, 21):
        # pacf(k) is the last coefficient of the order-k Yule-Walker solution
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toeplitz, r[1:k + 1])
        assert math.isclose(pacf[k], phi[-1], rel_tol=1e-7, abs_tol=1e-9)


def test_constant_series_has_null_acf(spark):
    data = [((D("2001-01-01") + dt.timedelta(days=i)).isoformat(), 2) for i in range(10)]
    days = series.series_days(series_rows(spark, data), "2001-01-01", "2001-01-10")
    assert all(r.acf is None for r in series.autocorrelation(days).collect())


def test_standardise(spark):
    z = np.array([r.z for r in series.standardise(series_rows(spark, DENSE), "2023-05-01", "2023-07-10")
                  .orderBy("date").collect()])
    assert abs(z.mean()) < 1e-12 and math.isclose(z.std(), 1.0)


def test_arima_echoes_known_days_and_forecasts_horizon(spark):
    dense = series.dense_daily(series_rows(spark, DENSE), "2023-05-01", "2023-07-10")
    out = arima.arima_per_series(dense, ["branch", "product_id"], D("2023-07-10"), 30, 2, 1, 1).collect()
    known = sorted((r for r in out if r.kind == "known"), key=lambda r: r.date)
    fc = sorted((r for r in out if r.kind == "forecast"), key=lambda r: r.date)
    assert [r.value for r in known] == [float(r.y) for r in dense.orderBy("date").collect()]
    assert len(fc) == 30 and fc[0].date == D("2023-07-11")
    assert all(r.lower <= r.value <= r.upper for r in fc)


def test_arima_recovers_an_autoregression():
    rng = np.random.default_rng(0)
    y = np.zeros(2000)
    for t in range(1, 2000):
        y[t] = 0.7 * y[t - 1] + rng.normal()
    const, phi, theta, _ = arima.fit((y - y.mean()) / y.std(), 1, 0, constant=True)
    assert abs(phi[0] - 0.7) < 0.05


def test_arima_beats_a_flat_forecast_on_held_out_days():
    rng = np.random.default_rng(5)
    n, h = 400, 5
    errors_model, errors_flat = [], []
    for _ in range(20):
        y = np.zeros(n + h)
        for t in range(1, n + h):
            y[t] = 0.8 * y[t - 1] + rng.normal()
        y += 50
        fc, _ = arima.forecast(y[:n], h, 1, 0, 0)
        errors_model.append(np.mean((fc - y[n:]) ** 2))
        errors_flat.append(np.mean((y[:n].mean() - y[n:]) ** 2))
    assert np.mean(errors_model) < np.mean(errors_flat)


def test_per_series_streaming_matches_grouped_calls(spark):
    import pandas as pd
    rng = np.random.default_rng(9)
    rows = [(f"b{i % 3}", f"p{i % 11}", D("2025-01-01") + dt.timedelta(days=int(d)), float(rng.integers(0, 9)))
            for i in range(33) for d in rng.choice(40, size=int(rng.integers(1, 30)), replace=False)]
    df = spark.createDataFrame(rows, "branch string, product_id string, date date, y double").dropDuplicates(
        ["branch", "product_id", "date"])

    def summary(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        return pd.DataFrame({"branch": [pdf["branch"].iloc[0]], "product_id": [pdf["product_id"].iloc[0]],
                             "n": [len(pdf)], "first": [float(pdf["y"].iloc[0])], "total": [float(pdf["y"].sum())]})

    schema = "branch string, product_id string, n long, first double, total double"
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # force series across batch ends
    try:
        got = sorted(tuple(r) for r in arima.per_series(df, ["branch", "product_id"], summary, schema).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    exp = sorted(tuple(r) for r in df.groupBy("branch", "product_id").applyInPandas(summary, schema).collect())
    assert got == exp


def test_many_series_are_forecast_at_once_like_each_alone():
    # Made-up series: few sales, many, one at the end (its regression has many solutions) and none.
    rng = np.random.default_rng(3)
    y = np.zeros((300, 180))
    for i in range(298):
        days = rng.choice(180, int(rng.choice([1, 2, 6, 40, 150])), replace=False)
        y[i, days] = rng.integers(1, 12, len(days))
    y[298, 178] = 5
    point, half = arima.forecast_all(y, 30, 2, 1, 1)
    for i in (0, 1, 2, 255, 256, 297, 298, 299):
        alone = arima.forecast(y[i], 30, 2, 1, 1)
        assert np.allclose(point[i], alone[0]) and np.allclose(half[i], alone[1])
    assert not point[299].any() and not half[299].any()


def test_series_of_different_lengths_are_forecast_together(spark):
    rows = [("B", f"P{n}", D("2025-01-01") + dt.timedelta(days=i), (i * 7 + n) % 5) for n in (0, 3, 20, 60) for i in range(max(n, 1))]
    dense = spark.createDataFrame(rows, "branch string, product_id string, date date, y long").where("product_id != 'P0' or date > '2025-01-01'")
    late = spark.createDataFrame([("B", "late", D("2025-06-01"), 4)], dense.schema)
    out = arima.arima_per_series(dense.union(late), ["branch", "product_id"], D("2025-03-01"), 4, 2, 1, 1).collect()
    for n in (3, 20, 60):
        y = np.array([(i * 7 + n) % 5 for i in range(n)], dtype=float)
        found = sorted((r.date, r.kind, r.value) for r in out if r.product_id == f"P{n}")
        assert [r[1] for r in found] == ["known"] * n + ["forecast"] * 4 and found[n][0] == D("2025-03-02")
        assert np.allclose([r[2] for r in found], [*y, *arima.forecast(y, 4, 2, 1, 1)[0]])
    assert [r.value for r in out if r.product_id == "late"] == [0.0] * 4  # no training days
