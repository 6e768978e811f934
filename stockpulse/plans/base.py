"""Shared building blocks of the named jobs: rates, clean sales, marts, windows.

Every job reads the raw tables of ``data_dir`` and declares one lazy plan;
date ranges are pushed as far down as the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.dates import as_date
from stockpulse.operators import dashboard, inventory, marts, rates, sales
from stockpulse.schemas import SALES_SCHEMA
from stockpulse.sources.raw import read_raw

DEFAULT_AS_OF = dt.date(2025, 12, 31)
RATES_AS_OF = dt.date(2026, 1, 10)
DAILY_LOOKBACK = 30
BACKFILL_LOOKBACK = 1825
INVENTORY_LOOKBACK = 3
INVENTORY_BACKFILL_LOOKBACK = 730
WINDOW_START, WINDOW_END = dt.date(2025, 12, 1), dt.date(2025, 12, 31)
STOCK_WINDOW_START, STOCK_WINDOW_END = dt.date(2025, 12, 2), dt.date(2025, 12, 31)


class Raw:
    """Lazy access to the raw tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def __getattr__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)


def clean_rates(raw: Raw, as_of=RATES_AS_OF) -> DataFrame:
    return rates.rates_clean(raw.rates_history, raw.rates_extracted, as_of)


def backfill_range(as_of=DEFAULT_AS_OF, lookback: int = BACKFILL_LOOKBACK) -> tuple[dt.date, dt.date]:
    as_of = as_date(as_of)
    return as_of - dt.timedelta(days=lookback), as_of


def picked_range(rng: tuple[dt.date, dt.date], start=None, end=None) -> tuple[dt.date, dt.date]:
    """``rng`` with the ends that are asked for in place of its own."""
    return as_date(start) or rng[0], as_date(end) or rng[1]


def clean_sales(raw: Raw, date_from, date_to) -> DataFrame:
    """Clean sales dated in [date_from, date_to] (rates up to date_to)."""
    date_from, date_to = as_date(date_from), as_date(date_to)
    if date_from > date_to:
        return raw.spark.createDataFrame([], SALES_SCHEMA)
    day_rates = rates.rates_clean(raw.rates_history, raw.rates_extracted, date_to)
    return sales.clean_sales(raw.invoice_lines, raw.product_catalog, day_rates, date_from, date_to)


def sales_mart(raw: Raw, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales mart rows of the backfill range, or those of [start, end]."""
    lo, hi = picked_range(backfill_range(as_of), start, end)
    return marts.sales_mart(clean_sales(raw, lo, hi), raw.storage_catalog, raw.product_catalog,
                            raw.category_catalog)


def sales_window(raw: Raw, start=WINDOW_START, end=WINDOW_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    mart = sales_mart(raw, start, end, as_of)
    return dashboard.enrich_window(mart, raw.branch_states, start, end, products=raw.product_catalog)


def inventory_rows(raw: Raw, date_from, date_to) -> DataFrame:
    return inventory.inventory_rows(raw.existence_history, raw.storage_catalog, date_from, date_to)


def inventory_mart(raw: Raw, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    lo, hi = picked_range(backfill_range(as_of, INVENTORY_BACKFILL_LOOKBACK), start, end)
    return marts.inventory_mart(inventory_rows(raw, lo, hi), raw.storage_catalog, raw.product_catalog,
                                raw.category_catalog)
