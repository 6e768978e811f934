"""Every job that has reference SQL returns the same rows as DuckDB."""

import pytest

from stockpulse.plans import queries
from stockpulse.plans.reference_sql import available, reference_sql

from compare import assert_same, duck, rows_of_duck, rows_of_spark

# Building blocks without a job of the same name.
BLOCKS = {"invoice_time", "capture_time", "clean_sales", "product_category", "sales_mart", "inventory_rows", "inventory_mart",
          "series_mart", "dense_series"}
# Jobs whose reference SQL states only some output columns (map values do not
# round-trip through DuckDB when a stored map repeats a key).
PROJECTED = {"existence_purge": ["_id"]}
NAMES = [n for n in available() if n not in BLOCKS and n != "__init__"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    if name in PROJECTED:
        df = df.select(*PROJECTED[name])
    con = duck(sf001)
    expected = rows_of_duck(con, reference_sql(name))
    assert_same(rows_of_spark(df), expected)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, name):
    """Same check on the small copy with nulls, repeated rows and repeated keys."""
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(queries, name)(spark, odd)
    if name in PROJECTED:
        df = df.select(*PROJECTED[name])
    expected = rows_of_duck(duck(odd), reference_sql(name))
    assert_same(rows_of_spark(df), expected)
