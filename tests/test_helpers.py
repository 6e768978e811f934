"""Small helpers: default window, composed filters, period filter, next
dataset id, upsert guard, missing tables and the model registry."""

import datetime as dt
import tempfile

import pytest

from stockpulse.functions.dates import default_window
from stockpulse.operators import dashboard, evaluation
from stockpulse.plans import jobs, queries
from stockpulse.sources import tables
from stockpulse.sources.raw import read_raw, read_series_dataset


def test_default_window():
    assert default_window(dt.date(2025, 3, 10)) == (dt.date(2025, 2, 15), dt.date(2025, 3, 10))
    assert default_window(dt.date(2025, 3, 20)) == (dt.date(2025, 3, 1), dt.date(2025, 3, 20))
    assert default_window(dt.date(2025, 1, 5)) == (dt.date(2024, 12, 15), dt.date(2025, 1, 5))


def test_sales_filter_matches_parameters(spark, sf001):
    window = queries.sales_window(spark, sf001)
    branch = window.where("branch is not null").groupBy("branch").count().orderBy("count", ascending=False).first()[0]
    f = dashboard.SalesFilter(start="2025-12-10", end="2025-12-20", branch=branch, include_outliers=False)
    got = f.apply(window).count()
    exp = window.where(f"date between date'2025-12-10' and date'2025-12-20' and branch = '{branch}' "
                       "and not is_outlier").count()
    assert got == exp


def test_filter_period(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), "A"), (dt.date(2025, 1, 2), "B"), (dt.date(2025, 1, 2), "A")],
                               "date date, category string")
    out = dashboard.filter_period(df, dates=["2025-01-02"], category=["A"]).collect()
    assert len(out) == 1 and out[0].category == "A"
    with pytest.raises(ValueError):
        dashboard.filter_period(df, brand=["x"])


def test_next_dataset_id(spark):
    # made-up dataset ids for the test
    ids = spark.createDataFrame([("RIVERA_1",), ("RIVERA_7",), ("VALLE_x",)], "dataset_id string")
    assert ids.select(dashboard.next_dataset_id(ids).alias("n")).first().n == 8
    empty = ids.limit(0)
    assert spark.range(1).select(dashboard.next_dataset_id(empty).alias("n")).first().n == 1


def test_upsert_refuses_all_key_tables(spark):
    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError):
        tables.upsert(df, df, ["k"])


def test_missing_table_reads_empty(spark):
    folder = tempfile.mkdtemp(prefix="empty-raw-")
    assert read_raw(spark, folder, "rates_extracted", missing_ok=True).count() == 0


def test_series_dataset_read_back(spark, sf0001):
    out = tempfile.mkdtemp(prefix="export-") + "/series"
    jobs.export_series_datasets(spark, sf0001, out)
    first = spark.read.parquet(out).select("branch", "product_id", "date").first()
    got = read_series_dataset(spark, out, first.branch, first.product_id, [first.date]).collect()
    assert got and all(r.date == first.date and r.product_id == first.product_id for r in got)


def test_model_registry():
    assert evaluation.model("ARIMA") == "arima"
    with pytest.raises(ValueError):
        evaluation.model("xgboost")


def test_interpolation_matches_pandas(spark):
    import pandas as pd
    rows = [("a", dt.date(2025, 1, 2), 4), ("a", dt.date(2025, 1, 5), 10), ("a", dt.date(2025, 1, 6), 1),
            ("b", dt.date(2025, 1, 4), 7)]
    df = spark.createDataFrame(rows, "element string, date date, units long")
    got = {(r.element, r.date): r.units for r in dashboard.interpolate_daily(df, "2025-01-01", "2025-01-08").collect()}
    for element in ("a", "b"):
        s = pd.Series({d: float(u) for e, d, u in rows if e == element})
        s = s.reindex([dt.date(2025, 1, i) for i in range(1, 9)]).interpolate("linear")
        for d, v in s.items():
            g = got[(element, d)]
            assert (g is None and pd.isna(v)) or abs(g - v) < 1e-9


def test_command_line_job(spark, sf0001):
    import os
    from stockpulse.plans import cli
    assert "sales_window" in cli.job_names() and "nightly_refresh" in cli.job_names()
    assert cli.parse_value("5") == 5 and cli.parse_value("null") is None and cli.parse_value("x") == "x"
    out = tempfile.mkdtemp(prefix="cli-") + "/abc"
    cli.main(["abc_classes", sf0001, "--param", "level=category", "--out", out])
    assert spark.read.parquet(out).count() == queries.abc_classes(spark, sf0001, level="category").count()
    assert os.path.isdir(out)


def test_growth_rounds_half_away_from_zero(spark):
    from pyspark.sql import functions as F
    from stockpulse.functions.stats import growth_rate
    # 800.125 / 800 - 1 = 0.00015625 -> 0.015625 % -> 0.02 (half up); -0.015625 % -> -0.02
    df = spark.createDataFrame([(800.125, 800.0), (799.875, 800.0), (5.0, 0.0), (None, 3.0)], "c double, p double")
    got = [r.g for r in df.select(growth_rate(F.col("c"), F.col("p")).alias("g")).collect()]
    assert got == [0.02, -0.02, 0.0, None]
