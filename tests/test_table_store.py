"""Keyed tables after an empty replacement and after a write that stopped."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions.dates import invoice_time
from stockpulse.sources import tables

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("date", T.DateType()), T.StructField("v", T.IntegerType())])


def test_an_empty_version_replaces_the_rows_before_it(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    assert tables.latest_version(spark, root) is None
    tables.write_version(spark.createDataFrame([("a", None, 1)], SCHEMA), root, 0)
    tables.write_version(spark.createDataFrame([], SCHEMA), root, 1)
    assert tables.latest_version(spark, root) == 1 and tables.read_latest(spark, root, SCHEMA).count() == 0


def test_a_stopped_write_changes_nothing_until_it_is_repeated(spark):
    root = tempfile.mkdtemp(prefix="months-") + "/table"
    march, april = dt.date(2025, 3, 4), dt.date(2025, 4, 1)

    def add(key, day, value=1):
        tables.upsert_partitions(spark, root, spark.createDataFrame([(key, day, value)], SCHEMA), SCHEMA, ["k"])

    def stored():
        return sorted((r.k, r.v) for r in tables.read_partitioned(spark, root, SCHEMA).collect())

    add("first", march)
    add("april", april)
    add("second", march)
    os.remove(f"{root}/v=2/_SUCCESS")  # as if the last write, made by this test, had stopped
    assert stored() == [("april", 1), ("first", 1)]
    add("second", march)
    add("first", march, 5)
    assert stored() == [("april", 1), ("first", 5), ("second", 1)]


def test_a_date_text_with_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2025-01-02",), ("2025-01-02\n",)], "fecha string")
    assert [r.t is None for r in df.select(invoice_time(F.col("fecha")).alias("t")).collect()] == [False, True]


def test_date_texts_are_read_by_a_cast(spark):
    texts = {"2024-02-29": dt.datetime(2024, 2, 29), "2025-01-02T03:04:05": dt.datetime(2025, 1, 2, 3, 4, 5),
             "2025-01-02 23:59:59": dt.datetime(2025, 1, 2, 23, 59, 59), "2025-02-29": None, "2025-01-02 24:00:00": None,
             "2025-01-02T03:04:60": None, "0000-01-01": None, "02/01/2025": None, "2025-1-2": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "fecha string").select("fecha", invoice_time("fecha").alias("t"))
    wall_clock = df.select("fecha", F.date_format("t", "yyyy-MM-dd HH:mm:ss").alias("t")).collect()
    assert {r.fecha: r.t for r in wall_clock} == {k: v and str(v) for k, v in texts.items()}
    # reading by a format costs several times as much
    assert "gettimestamp" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_of_known_months_are_worked_out_once(spark):
    root = tempfile.mkdtemp(prefix="months-") + "/table"
    seen = spark.sparkContext.accumulator(0)

    def count(v):
        seen.add(1)
        return v

    rows = spark.createDataFrame([("a", dt.date(2025, 3, 4), 1), ("b", dt.date(2025, 4, 1), 2)], SCHEMA)
    rows = rows.withColumn("date", F.udf(count, "date")("date"))
    tables.upsert_partitions(spark, root, rows, SCHEMA, ["k"], merge=lambda existing, new: existing.unionByName(new),
                             months={"2025-03-01", "2025-04-01"})
    assert seen.value == 2
    assert [r.k for r in tables.read_partitioned(spark, root, SCHEMA, {"2025-04-01"}).collect()] == ["b"]
