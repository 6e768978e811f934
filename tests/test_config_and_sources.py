"""Experiment settings validation, the JSON document reader's quarantine,
the load-once guard, empty-input policies and long pick lists."""

import datetime as dt
import json
import os
import tempfile

import pytest

from stockpulse.plans import jobs, queries
from stockpulse.plans.config import ExperimentConfig
from stockpulse.schemas import RAW_SCHEMAS
from stockpulse.sources.raw import read_documents
from stockpulse.operators import inventory


def test_config_from_yaml():
    text = """
model_type: ARIMA
parameters: {p: 3, d: 1, q: 2}
training_data_start_date: "2025-09-01"
training_data_end_date: "2026-03-30"
frequency: "daily"
horizon: 30
training_window: 180
"""
    cfg = ExperimentConfig.from_yaml(text)
    assert cfg.order == (3, 1, 2) and cfg.start == dt.date(2025, 9, 1) and cfg.window == 180


@pytest.mark.parametrize("kwargs", [
    {"start": "2025-02-01", "end": "2025-01-01"},
    {"start": "2025-01-01", "end": "2025-02-01", "horizon": -10},
    {"start": "2025-01-01", "end": "2025-02-01", "window": -20},
    {"start": "2025-01-01", "end": "2025-02-01", "frequency": "hourly"},
])
def test_invalid_config(kwargs):
    with pytest.raises(ValueError):
        ExperimentConfig(**kwargs)


def test_sentinels_are_kept():
    cfg = ExperimentConfig(start="oldest", end="latest")
    assert cfg.start == "oldest" and cfg.end == "latest"


def test_document_reader_quarantines_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    path = os.path.join(folder, "snapshot.json")
    good = {"_id": "a" * 24, "codigo": "P1", "activo": True, "almacenes": [{"almacen": "S1", "existencia": 3}]}
    with open(path, "w") as fh:
        fh.write(json.dumps(good) + "\n")
        fh.write('{"_id": "broken", "codigo": \n')  # made-up malformed line for the test
    docs, bad = read_documents(spark, path, RAW_SCHEMAS["existence_snapshot"])
    assert [r.codigo for r in docs.collect()] == ["P1"]
    assert bad.count() == 1


def test_load_once_and_empty_policy(spark):
    wh = jobs.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    # made-up branch and state for the test
    df = spark.createDataFrame([("RIVERA NORTE", "VALLE ALTO")], "branch string, state string")
    assert wh.load_once("geometries", df) is True
    assert wh.load_once("geometries", df) is False
    empty = df.limit(0)
    assert jobs.require_non_empty(empty, "x", "skip") is False
    with pytest.raises(jobs.EmptyInput):
        jobs.require_non_empty(empty, "x", "stop")


def test_long_pick_list_equals_short_one(spark, sf001):
    full = queries.inventory_window(spark, sf001)
    products = [r.product_id for r in full.select("product_id").distinct().limit(3).collect()]
    filler = [f"NOPE{i}" for i in range(inventory.MAX_INLINE_ELEMENTS + 5)]
    short = queries.inventory_window(spark, sf001, elements=products).count()
    long = queries.inventory_window(spark, sf001, elements=products + filler).count()
    assert short == long and short > 0


def test_evaluation_with_monthly_target(spark, sf001):
    cfg = ExperimentConfig(start="2025-01-01", end="2025-12-31", window=90, horizon=30, frequency="monthly",
                           order=(1, 1, 1))
    out = queries.forecast_evaluation(spark, sf001, config=cfg).collect()
    assert out and all(r.n == 30 and r.rmse >= 0 and r.accepted == (r.rmse <= 3) for r in out)
