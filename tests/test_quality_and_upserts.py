"""Quality checks against direct counts, and the keyed-upsert and capture rules."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stockpulse.plans import queries
from stockpulse.sources import tables


def test_rate_append_with_fetched_value(spark, sf001):
    out = queries.rate_daily_append(spark, sf001, as_of="2025-06-02", fetched=18.5)
    row = out.where(F.col("date") == dt.date(2025, 6, 2)).collect()
    assert len(row) == 1 and row[0].exchange_rate == 18.5 and row[0].fallback == ""
    base = spark.read.parquet(os.path.join(sf001, "rates_extracted.parquet"))
    assert out.count() == base.where(F.col("date") != dt.date(2025, 6, 2)).count() + 1


def test_upsert_replaces_equal_keys_with_nulls(spark):
    old = spark.createDataFrame([("a", None, 1), ("b", "x", 2)], "k1 string, k2 string, v int")
    new = spark.createDataFrame([("a", None, 9), ("c", "y", 3)], "k1 string, k2 string, v int")
    got = sorted(tuple(r) for r in tables.upsert(old, new, ["k1", "k2"]).collect())
    assert got == [("a", None, 9), ("b", "x", 2), ("c", "y", 3)]


def test_a_written_version_is_never_overwritten(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    tables.write_version(df, root, 0)
    with pytest.raises(AnalysisException):
        tables.write_version(df.limit(0), root, 0)
    assert tables.read_latest(spark, root, df.schema).count() == 1 and tables.next_version(spark, root) == 1
    tables.write_version(df.union(spark.createDataFrame([(2, "b")], "id int, v string")), root, 1)
    assert tables.latest_version(spark, root) == 1
    assert tables.read_latest(spark, root, df.schema).count() == 2


def test_capture_is_a_no_op_on_a_captured_day(spark, sf001):
    assert queries.existence_capture(spark, sf001, as_of="2025-12-31").count() == 0
    fresh = queries.existence_capture(spark, sf001, as_of="2026-01-01")
    rows = fresh.collect()
    assert rows and all(len(r["_id"]) == 24 and r.fechaRegistro == "2026-01-01" for r in rows)
    assert all(v > 0 for r in rows for v in r.almacenes.values())
    assert fresh.select("_id").distinct().count() == len(rows)


def test_capture_keeps_the_later_repeated_storage(spark):
    from stockpulse.operators import inventory
    from stockpulse.schemas import RAW_SCHEMAS
    # made-up snapshot documents for the test
    rows = [("a" * 24, "P1", True, [("S1", 3), ("S2", 0), ("S1", 5), ("S3", -2)]),
            ("b" * 24, "P2", None, [("S1", 0)]),
            ("c" * 24, "P3", False, None)]
    snap = spark.createDataFrame(rows, RAW_SCHEMAS["existence_snapshot"])
    out = inventory.capture_documents(snap, "2026-01-01").collect()
    assert len(out) == 1
    doc = out[0]
    assert doc.almacenes == {"S1": 5} and doc.productoReferencia.existenciaId == "a" * 24
    assert doc.productoReferencia.codigo == "P1" and doc.fechaRegistro == "2026-01-01"
