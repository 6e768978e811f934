"""The streaming ingest gives the batch result whatever the batch cuts, and
a rerun over the same files changes nothing."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from stockpulse.operators import inventory, rates, sales
from stockpulse.schemas import RAW_SCHEMAS
from stockpulse.sources.raw import read_raw
from stockpulse.streaming import ingest

from compare import assert_same, rows_of_spark

TABLES = ["invoice_lines", "existence_history", "product_catalog", "rates_history", "rates_extracted",
          "storage_catalog"]


def split_copy(spark, src_dir, pieces=4):
    """Copy the tables into a new folder, the two stream tables as several files."""
    out = tempfile.mkdtemp(prefix="stream-src-")
    for t in TABLES:
        df = read_raw(spark, src_dir, t)
        if t in ("invoice_lines", "existence_history"):
            df.repartition(pieces).write.parquet(os.path.join(out, f"{t}.parquet"))
        else:
            df.coalesce(1).write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


def test_sales_stream_equals_batch(spark, sf0001):
    data = split_copy(spark, sf0001)
    root = ingest.run_sales_stream(spark, data, max_files_per_trigger=1)
    got = ingest.stream_sales_table(spark, root)
    lines = read_raw(spark, data, "invoice_lines")
    day_rates = rates.rates_clean(read_raw(spark, data, "rates_history"), read_raw(spark, data, "rates_extracted"),
                                  "2026-01-10")
    expected = sales.one_row_per_key(
        ingest.clean_stream_lines(lines, read_raw(spark, data, "product_catalog"), day_rates))
    assert_same(rows_of_spark(got), rows_of_spark(expected))
    daily = ingest.stream_daily_table(spark, root)
    expected_daily = expected.groupBy("product_id", "date").agg(F.sum("quantity").cast("bigint").alias("units"))
    assert_same(rows_of_spark(daily), rows_of_spark(expected_daily))
    # a rerun finds no new files and leaves the tables as they are
    again = ingest.run_sales_stream(spark, data, max_files_per_trigger=2)
    assert again == root
    assert_same(rows_of_spark(ingest.stream_sales_table(spark, root)), rows_of_spark(expected))


def test_late_lines_are_counted(spark, sf0001):
    data = split_copy(spark, sf0001, pieces=2)
    root = ingest.run_sales_stream(spark, data)
    _, late = ingest.eligible_lines(read_raw(spark, data, "invoice_lines"))
    assert_same(rows_of_spark(ingest.stream_late_table(spark, root)), rows_of_spark(late))


def test_late_lines_of_a_month_are_one_small_file(spark, sf0001):
    root = ingest.run_sales_stream(spark, split_copy(spark, sf0001, pieces=3))
    files = ingest.stream_late_table(spark, root).count() and glob.glob(f"{root}/late/v=*/part_month=*/*.parquet")
    assert files and len(files) == len({os.path.dirname(f) for f in files})


def test_lines_per_day(spark):
    # Made-up lines: (date text, captured, price).
    lines = [("2025-01-01", "2025-01-31", 1.0), ("2025-01-01", "2025-01-31 00:00:01", 1.0), ("2025-01-01", "2025-03-01", 0.0),
             ("2025-01-02T10:00:00", "2025-01-02", 0.0), ("no date", "2025-01-02", 1.0)]
    df = spark.createDataFrame(lines, "fecha string, captured_at string, precio double").withColumn("captured_at", F.col("captured_at").cast("timestamp"))
    assert sorted((str(r.date), r.late_lines, r.on_time_lines) for r in ingest.lines_per_day(df).collect()) == [
        ("2025-01-01", 2, 1), ("2025-01-02", 0, 0)]


def test_inventory_stream_equals_batch(spark, sf0001):
    data = split_copy(spark, sf0001, pieces=3)
    root = ingest.run_inventory_stream(spark, data, max_files_per_trigger=1)
    got = ingest.stream_inventory_table(spark, root)
    expected = inventory.all_inventory_rows(read_raw(spark, data, "existence_history"),
                                            read_raw(spark, data, "storage_catalog"))
    assert_same(rows_of_spark(got), rows_of_spark(expected))


def test_days_close_once_and_late_lines_are_dropped(spark, tmp_path):
    # Made-up lines: (invoice, product, day, captured, units), one file after the other.
    files = [[("f1", "lamp", "2025-01-01", "2025-01-01", 3), ("f1", "lamp", "2025-01-01", "2025-01-02", 9), ("f2", "lamp", "2025-01-01", "2025-01-01", 2)],
             [("f3", "desk", "2025-03-15", "2025-03-15", 1), ("f4", "lamp", "2029-01-01", "2025-03-15", 1)],
             [("f5", "desk", "2025-03-16", "2025-03-16", 4)], [("f6", "desk", "2025-03-17", "2025-03-17", 1)],
             [("f7", "lamp", "2025-01-01", "2025-03-18", 100)], [("f8", "desk", "2025-06-01", "2025-06-01", 1)]]

    def add(numbers):
        for i in numbers:
            rows = [(product, float(units), 5.0, 5.0, invoice, day, "s", "c", dt.datetime.fromisoformat(captured)) for invoice, product, day, captured, units in files[i]]
            spark.createDataFrame(rows, RAW_SCHEMAS["invoice_lines"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/invoice_lines.parquet")

    for name, rows in {"product_catalog": [("lamp", 1, "a", 1.0, 0, 0), ("desk", 1, "b", 1.0, 0, 0)], "rates_history": [(dt.date(2024, 1, 1), 20.0)],
                       "rates_extracted": []}.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    add(range(4))
    root = ingest.run_closed_days(spark, str(tmp_path), max_files_per_trigger=1)
    found = {("lamp", dt.date(2025, 1, 1), 5)}
    assert {tuple(r) for r in ingest.closed_days_table(spark, root).collect()} == found
    # After a restart closed days stay as they are and others close.
    add(range(4, 6))
    assert ingest.run_closed_days(spark, str(tmp_path), max_files_per_trigger=1) == root
    rows = [tuple(r) for r in ingest.closed_days_table(spark, root).collect()]
    assert sorted(rows) == sorted(found | {("desk", dt.date(2025, 3, 15), 1), ("desk", dt.date(2025, 3, 16), 4), ("desk", dt.date(2025, 3, 17), 1)})


def test_closed_days_equal_the_batch_result(spark, sf0001):
    data = split_copy(spark, sf0001, pieces=1)
    root = ingest.run_closed_days(spark, data)
    day_rates = rates.rates_clean(read_raw(spark, data, "rates_history"), read_raw(spark, data, "rates_extracted"), "2026-01-10")
    lines = read_raw(spark, data, "invoice_lines")
    expected = sales.earlier_sales(lines, read_raw(spark, data, "product_catalog"), day_rates)
    last = expected.agg(F.max("date")).first()[0] - dt.timedelta(days=ingest.LATE_AFTER_DAYS)
    expected = expected.where(F.col("date") < F.lit(last)).groupBy("product_id", "date").agg(F.sum("quantity").cast("bigint").alias("units"))
    assert_same(rows_of_spark(ingest.closed_days_table(spark, root)), rows_of_spark(expected))


def test_date_texts_of_a_batch_are_read_once(spark, sf0001):
    lines = read_raw(spark, sf0001, "invoice_lines")
    for plan in (ingest.eligible_lines(lines)[0], ingest.lines_per_day(lines)):
        assert plan._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
