"""Whole-table forecast jobs on the smallest folder: shapes and invariants."""

import datetime as dt

from pyspark.sql import functions as F

from stockpulse.operators import arima, evaluation, forecast, series
from stockpulse.plans import queries
from stockpulse.plans.base import Raw, sales_mart
from stockpulse.plans.config import ExperimentConfig
from stockpulse.schemas import RAW_SCHEMAS


def test_arima_forecast_shape(spark, sf0001):
    out = queries.arima_forecast(spark, sf0001, window=60, horizon=10)
    per = out.groupBy("branch", "product_id").agg(
        F.count_if(F.col("kind") == "known").alias("known"), F.count_if(F.col("kind") == "forecast").alias("fc"),
        F.min(F.when(F.col("kind") == "forecast", F.col("date"))).alias("first_fc")).collect()
    assert per
    for r in per:
        assert r.known == 60 and r.fc == 10 and r.first_fc == dt.date(2025, 3, 2)
    bad = out.where((F.col("kind") == "forecast") & ~((F.col("lower") <= F.col("value")) & (F.col("value") <= F.col("upper"))))
    assert bad.count() == 0


def test_forecast_evaluation_gate(spark, sf0001):
    rows = queries.forecast_evaluation(spark, sf0001, window=60, horizon=15).collect()
    assert rows and all(r.n == 15 and r.accepted == (r.rmse <= 3) and r.mae <= r.rmse + 1e-9 for r in rows)


def test_rolling_origin_parts(spark, sf0001):
    periods = queries.rolling_origin_evaluation(spark, sf0001, first_start="2024-01-01", last_month="2025-06")
    rows = periods.collect()
    assert len(rows) == 18 - 7 + 1
    assert all(r.wins + r.draws + r.losses == r.n_series for r in rows)
    totals = {r.model for r in queries.rolling_origin_evaluation(spark, sf0001, first_start="2024-01-01",
                                                                  last_month="2025-06", part="totals").collect()}
    assert totals == {"arima", "heuristic"}
    ranking = queries.rolling_origin_evaluation(spark, sf0001, first_start="2024-01-01", last_month="2025-06",
                                                part="ranking").collect()
    assert {r.side for r in ranking} == {"best", "worst"} and all(1 <= r.rank <= 5 for r in ranking)


def test_heuristic_forecast_floor(spark, sf0001):
    rows = queries.heuristic_forecast(spark, sf0001).collect()
    assert rows and all(r.prediction >= 0 for r in rows)
    assert all(r.prediction == 0 for r in rows if r.remaining_days == 0)


def test_window_forecasts_equal_those_of_the_training_rows(spark, sf0001):
    raw = Raw(spark, sf0001)
    rows = series.series_rows(sales_mart(raw)).persist()
    start = dt.date(2025, 5, 1)
    train = rows.where(F.col("date").between(start, start + dt.timedelta(days=179)))
    found = {(r.branch, r.product_id): r for r in evaluation.window_forecasts(rows, raw.client_catalog, [start, dt.date(2025, 1, 1)])
             .where(F.col("window_start") == F.lit(start)).collect()}
    assert len(found) == rows.select("branch", "product_id").distinct().count()
    expected = {(r.branch, r.product_id): r.prediction for r in forecast.heuristic_forecast(train, raw.client_catalog).collect()}
    assert all(r.heuristic == expected.get(key, 0.0) for key, r in found.items())
    last = {tuple(r)[:2]: r.u for r in train.where(F.col("date") >= start + dt.timedelta(days=150)).groupBy("branch", "product_id")
            .agg(F.sum("quantity").alias("u")).collect()}
    assert all(r.previous_month == last.get(key, 0) and r.arima >= 0 for key, r in found.items())


def test_each_series_gets_the_model_with_the_least_error(spark, sf0001):
    found = queries.series_model_choice(spark, sf0001, first_start="2025-01-01").collect()
    last = series.series_rows(sales_mart(Raw(spark, sf0001), "2025-12-02", "2025-12-31")).groupBy("branch", "product_id").agg(F.sum("quantity").alias("u"))
    units = {tuple(r)[:2]: r.u for r in last.collect()}
    assert found and {r.model for r in found} == set(evaluation.MODELS)
    for r in found:
        assert r.error <= r.previous_month_error and r.next_units >= 0
        assert r.model != "previous_month" or (r.error == r.previous_month_error and r.next_units == units.get((r.branch, r.product_id), 0))


def test_a_rule_sheet_goes_before_the_built_in_table(spark):
    # Made-up rules: the first one needs q3 >= 10, the second always applies.
    rules = spark.createDataFrame([("2", "sss ", 1, 31, 2, None, [0, 0, 0, 100, 0, 300]), ("1", "SSS", 1, 31, 1, [0, 0, 0, 1, 0, -10], [0, 0, 50, 50, 0, 0])],
                                  RAW_SCHEMAS["forecast_rules"])
    months = spark.createDataFrame([("a", 1, 2, 3, 4), ("b", 1, 2, 8, 12)], "name string, q0 long, q1 long, q2 long, q3 long")
    last, q = F.lit(dt.date(2025, 5, 10)), [F.col(f"q{i}") for i in range(4)]
    rows = months.crossJoin(forecast.rule_sheet(rules))
    found = {r.name: r.s for r in rows.select("name", forecast.rule_columns(q, last, F.lit(0), sheet=F.col("sheet"))[0].alias("s")).collect()}
    assert found == {"a": 7.0, "b": 10.0}


def test_settings_choose_model_and_dates(spark, sf0001):
    settings = {"start": "oldest", "end": "latest", "window": 60, "horizon": 15}
    arima = queries.forecast_evaluation(spark, sf0001, config=ExperimentConfig(**settings)).collect()
    rule = queries.forecast_evaluation(spark, sf0001, config=ExperimentConfig(**settings, model="heuristic")).collect()
    assert arima and all(r.n == 15 for r in arima) and rule and all(r.n == 1 for r in rule)
    short = ExperimentConfig(start="2025-01-01", end="2025-02-15", window=60, horizon=15, model="previous_month")
    assert all(r.mae == r.mfe for r in queries.forecast_evaluation(spark, sf0001, config=short).collect())  # no true units after the end


def test_windows_hold_the_units_of_their_own_days(spark):
    # Made-up sales on the first and last days of a window's training and test days.
    first = dt.date(2025, 1, 1)
    sold = {0: 1, 149: 2, 150: 4, 179: 8, 180: 16, 209: 32, 210: 64}
    rows = spark.createDataFrame([("B", "P", first + dt.timedelta(days=i), units, "c") for i, units in sold.items()],
                                 "branch string, product_id string, date date, quantity int, client_id string")
    clients = spark.createDataFrame([("c",)], "client_id string")
    starts = [first + dt.timedelta(days=211), first, dt.date(2025, 1, 2)]  # in any order
    found = {r.window_start: r for r in evaluation.window_forecasts(rows, clients, starts).collect()}
    assert {day: (r.truth, r.previous_month) for day, r in found.items()} == {
        first: (48, 12), dt.date(2025, 1, 2): (96, 24), starts[0]: (0, 0)}
    assert (found[starts[0]].heuristic, found[starts[0]].arima) == (0, 0)


def test_windows_are_fitted_in_all_tasks_and_silent_ones_left_out(spark):
    # Made-up sales of two series; the second is silent after January.
    sold = [("P", dt.date(2024, 1, 10), 4), ("P", dt.date(2025, 6, 1), 9), ("Q", dt.date(2024, 1, 20), 2)]
    rows = spark.createDataFrame([("B", *x, "c") for x in sold], "branch string, product_id string, date date, quantity int, client_id string")
    clients = spark.createDataFrame([("c",)], "client_id string")
    starts, latest = [dt.date(2023, 7, 1), dt.date(2024, 9, 1), dt.date(2024, 12, 1)], dt.date(2025, 3, 1)
    whole = evaluation.window_forecasts(rows, clients, [*starts, latest])
    assert whole.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    short = evaluation.window_forecasts(rows, clients, [*starts, latest], always=latest)
    silent = {tuple(r) for r in whole.collect()} - {tuple(r) for r in short.collect()}
    assert {r[:3] for r in silent} == {(starts[1], "B", "P"), (starts[1], "B", "Q"), (starts[2], "B", "Q")} and not any(any(r[3:]) for r in silent)
    assert sorted(evaluation.choose_models(whole, starts, latest).collect()) == sorted(evaluation.choose_models(short, starts, latest).collect())


def test_test_days_meet_their_forecasts_without_a_join(spark):
    # Made-up sales; the second series sells on test days only.
    start = dt.date(2025, 1, 1)
    sold = [("P", i, i % 5 + 1) for i in range(0, 50, 3)] + [("Q", 41, 2), ("Q", 49, 7)]
    rows = spark.createDataFrame([("B", p, start + dt.timedelta(days=i), u) for p, i, u in sold], "branch string, product_id string, date date, quantity int")
    for frequency in ("daily", "weekly"):
        found = evaluation.evaluate_split(rows, start, 40, 10, frequency=frequency)
        assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
        split = series.train_test(rows, start, 40, 10, frequency)
        ahead = arima.arima_per_series(split, series.SERIES, start + dt.timedelta(days=39), 10, 2, 1, 1, echo_known=False)
        pairs = ahead.withColumnRenamed("value", "p").join(split, [*series.SERIES, "date"])
        expected = {r.product_id: r for r in forecast.score(pairs, series.SERIES, "date").collect()}
        assert len(expected) == 2
        for r in found.collect():
            assert r.n == 10 and all(abs(r[x] - expected[r.product_id][x]) < 1e-9 for x in ("mae", "mfe", "rmse"))
