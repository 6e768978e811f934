"""Helpers that compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

RAW = ["invoice_lines", "existence_history", "existence_snapshot", "product_catalog", "category_catalog",
       "client_catalog", "storage_catalog", "branch_states", "rates_history", "rates_extracted"]
BACKUP = ["legacy_categories", "legacy_products", "legacy_rates", "legacy_fetched_rates", "legacy_invoice_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW + BACKUP:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    # floats are ordered by a rounded text so last-digit noise does not reorder rows
    return tuple((x is None, str(type(x).__name__), f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(spark_rows, duck_rows, rel=1e-6):
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} spark rows vs {len(duck_rows)} duckdb rows"
    for a, b in zip(spark_rows, duck_rows):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
