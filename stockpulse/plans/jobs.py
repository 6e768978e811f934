"""Jobs with side effects: the nightly refresh, backfills and one-off imports.

Tables live in a warehouse folder (by default under the session's shared
checkpoint folder).  Fact tables (sales, inventory and their marts) are
partitioned by month and an upsert rewrites only the months it touches;
small tables (rates, dimensions, captures) are written as numbered versions
(:mod:`stockpulse.sources.tables`).  Upserts replace rows of equal key, so
replaying a stopped run writes the same rows again instead of duplicating
them.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.dates import as_date
from stockpulse.operators import dimensions, evaluation, inventory, marts, quality, rates, sales, series
from stockpulse.plans import base
from stockpulse.schemas import (BACKUP_SCHEMAS, IMPORTED_COLUMNS, INVENTORY_KEY, MODEL_FORECASTS_SCHEMA, PURGED_SCHEMA, RATES_CLEAN_SCHEMA, RAW_SCHEMAS,
                                SALES_KEY, SALES_MART_COLUMNS, SERIES_MODELS_SCHEMA)
from stockpulse.session import configure, shared_dir
from stockpulse.sources import tables
from stockpulse.sources.raw import read_files

REQUIRED_INPUTS = ("invoice_lines", "product_catalog", "storage_catalog", "category_catalog", "existence_snapshot")

# Days of sales that a forecast of the next month is made from.
TRAINING_DAYS = 180


class EmptyInput(RuntimeError):
    """A required input table has no rows; the run stops before writing."""


class Warehouse:
    """Named tables as numbered versions under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema) -> DataFrame:
        return tables.read_latest(self.spark, self.path(name), schema)

    def _next(self, name: str) -> int:
        return tables.next_version(self.spark, self.path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        tables.write_version(df, self.path(name), self._next(name))

    def upsert(self, name: str, df: DataFrame, keys: list[str]) -> None:
        existing = self.read(name, df.schema)
        tables.write_version(tables.upsert(existing, df, keys), self.path(name), self._next(name))

    def upsert_facts(self, name: str, df: DataFrame, keys: list[str]) -> None:
        """Keyed upsert into a month-partitioned fact table, rewriting only
        the months ``df`` touches."""
        tables.upsert_partitions(self.spark, self.path(name), df, df.schema, keys)

    def read_facts(self, name: str, schema) -> DataFrame:
        return tables.read_partitioned(self.spark, self.path(name), schema)

    def load_once(self, name: str, df: DataFrame) -> bool:
        """Write ``df`` unless the table already holds a row; True when written."""
        if not self.read(name, df.schema).isEmpty():
            return False
        self.replace(name, df)
        return True

    def append(self, name: str, df: DataFrame) -> None:
        existing = self.read(name, df.schema)
        tables.write_version(existing.unionByName(df), self.path(name), self._next(name))


def default_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return Warehouse(spark, f"{shared_dir(spark)}/warehouse/{tables.LAYOUT}/{tag}")


def require_non_empty(df: DataFrame, name: str, policy: str = "stop") -> bool:
    """Whether ``df`` has rows; with policy ``stop`` an empty input raises,
    with ``skip`` the caller leaves the step out."""
    if policy not in ("stop", "skip"):
        raise ValueError("policy must be 'stop' or 'skip'")
    if df.isEmpty():
        if policy == "stop":
            raise EmptyInput(f"required input {name} is empty")
        return False
    return True


def require_inputs(raw: base.Raw, names=REQUIRED_INPUTS) -> None:
    for name in names:
        require_non_empty(getattr(raw, name), name, "stop")


def nightly_refresh(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh rates, dimensions, sales and its mart, the day's stock capture,
    inventory and its mart for ``as_of``; returns the sales mart rows of the
    last 30 days as stored."""
    configure(spark)
    as_of = as_date(as_of)
    raw = base.Raw(spark, data_dir)
    wh = warehouse or default_warehouse(spark, data_dir)
    from stockpulse.plans.queries import required_columns_check
    quality.assert_required_columns(required_columns_check(spark, data_dir))
    require_inputs(raw)
    # Rates that were fetched into the warehouse go before those of the raw table.
    extracted = tables.upsert(raw.rates_extracted, wh.read("rates_extracted", RAW_SCHEMAS["rates_extracted"]), ["date"])
    # One rate is enough for a calendar; without any, every sale would be dropped.
    require_non_empty(rates.rates_clean(raw.rates_history, extracted, as_of), "exchange rates")

    wh.replace("invoice_quarantine", sales.quarantine_invoices(raw.invoice_lines))
    wh.replace("staging_rates", rates.rates_clean(raw.rates_history, extracted, as_of))
    wh.replace("categories", dimensions.category_dimension(raw.category_catalog))
    wh.replace("products", dimensions.product_dimension(raw.product_catalog, raw.category_catalog))
    wh.replace("clients", dimensions.client_dimension(raw.client_catalog))
    wh.replace("storages", dimensions.storage_dimension(raw.storage_catalog, raw.branch_states))

    lo, hi = base.backfill_range(as_of, base.DAILY_LOOKBACK)
    day_rates = wh.read("staging_rates", RATES_CLEAN_SCHEMA)
    new_sales = sales.clean_sales(raw.invoice_lines, raw.product_catalog, day_rates, lo, hi)
    wh.upsert_facts("sales", new_sales, SALES_KEY)
    fresh = wh.read_facts("sales", new_sales.schema).where(F.col("date").between(lo, hi))
    mart = marts.sales_mart(fresh, raw.storage_catalog, raw.product_catalog, raw.category_catalog)
    wh.upsert_facts("sales_mart", mart, SALES_KEY)

    captured = inventory.capture_documents(raw.existence_snapshot, as_of)
    purged = wh.read("purged_documents", PURGED_SCHEMA)
    kept = raw.existence_history.join(purged, "_id", "left_anti").select(*raw.existence_history.columns)
    if not inventory.already_captured(kept.unionByName(wh.read("stock_captures", captured.schema)), as_of):
        wh.append("stock_captures", captured)
    history = kept.unionByName(wh.read("stock_captures", captured.schema))
    ilo, ihi = base.backfill_range(as_of, base.INVENTORY_LOOKBACK)
    rows = inventory.inventory_rows(history, raw.storage_catalog, ilo, ihi)
    wh.upsert_facts("inventory", rows, INVENTORY_KEY)
    fresh_inv = wh.read_facts("inventory", rows.schema).where(F.col("date").between(ilo, ihi))
    wh.upsert_facts("inventory_mart", marts.inventory_mart(fresh_inv, raw.storage_catalog, raw.product_catalog,
                                                           raw.category_catalog), INVENTORY_KEY)
    out = wh.read_facts("sales_mart", mart.schema).where(F.col("date").between(lo, hi))
    return out.select(*SALES_MART_COLUMNS)


def sales_backfill_job(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF,
                       lookback: int = base.BACKFILL_LOOKBACK, warehouse: Warehouse | None = None) -> None:
    """Upsert the backfill window's clean sales and mart rows."""
    raw = base.Raw(spark, data_dir)
    wh = warehouse or default_warehouse(spark, data_dir)
    lo, hi = base.backfill_range(as_of, lookback)
    clean = base.clean_sales(raw, lo, hi)
    wh.upsert_facts("sales", clean, SALES_KEY)
    stored = wh.read_facts("sales", clean.schema).where(F.col("date").between(lo, hi))
    wh.upsert_facts("sales_mart", marts.sales_mart(stored, raw.storage_catalog, raw.product_catalog,
                                                   raw.category_catalog), SALES_KEY)


def export_series_datasets(spark: SparkSession, data_dir: str, out: str, start=dt.date(2021, 1, 1),
                           end=base.DEFAULT_AS_OF) -> None:
    """Write the per-series sales datasets as one Parquet dataset partitioned
    by branch (product stays a sorted column: too many values for folders).
    ``out`` must not exist yet."""
    rows = series.export_rows(series.series_rows(base.sales_mart(base.Raw(spark, data_dir), start, end)), start, end)
    (rows.repartition("branch").sortWithinPartitions("product_id", "date")
     .write.partitionBy("branch").parquet(out))


def legacy_backup_import(spark: SparkSession, data_dir: str, files: dict[str, str] | None = None,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """One-off import of the earlier system's backup into the warehouse's raw layer.

    ``files`` maps backup tables to paths read by suffix (.json, .parquet, or
    .csv with ';'); the others are ``<table>.parquet`` in the data folder.
    Stored categories and products are replaced by id and rates by date; the
    earlier invoice lines are a table of their own.  An empty backup table stops
    the import before it writes.  Returns every record written, with the name of
    its ``target`` table.
    """
    configure(spark)
    wh = warehouse or default_warehouse(spark, data_dir)
    backup = {name: read_files(spark, (files or {}).get(name, f"{data_dir.rstrip('/')}/{name}.parquet"), schema)
              for name, schema in BACKUP_SCHEMAS.items()}
    for name, df in backup.items():
        require_non_empty(df, name)
    fetched = F.max(F.struct("fetched_at", "exchange_rate"))["exchange_rate"]
    unknown = dimensions.UNKNOWN_CATEGORY_ID
    categories = backup["legacy_categories"].selectExpr("idCategoria as category_id", "idPadre as parent_id", "nombre as category")
    records = {
        "category_catalog": (dimensions.category_dimension(categories.where(~F.col("category_id").eqNullSafe(unknown))), ["category_id"]),
        "product_catalog": (backup["legacy_products"], ["product_id"]),
        "rates_history": (backup["legacy_rates"].selectExpr("Date as date", "Close as exchange_rate"), ["date"]),
        "rates_extracted": (backup["legacy_fetched_rates"].where("fetched_at is not null").groupBy(F.to_date("fetched_at").alias("date"))
                            .agg(fetched.alias("exchange_rate")).withColumn("fallback", F.lit("")), ["date"]),
        "invoice_lines": (backup["legacy_invoice_lines"], None),
    }
    out = None
    for target, (df, keys) in records.items():
        if keys:
            wh.upsert(f"raw_{target}", df, keys)
        else:
            wh.replace(f"raw_{target}", df)
        named = df.withColumn("target", F.lit(target))
        out = named if out is None else out.unionByName(named, allowMissingColumns=True)
    return out.select(*IMPORTED_COLUMNS)


def inventory_backfill_job(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF,
                           lookback: int = base.INVENTORY_BACKFILL_LOOKBACK,
                           warehouse: Warehouse | None = None) -> None:
    """Upsert the backfill window's inventory rows and inventory mart rows."""
    raw = base.Raw(spark, data_dir)
    wh = warehouse or default_warehouse(spark, data_dir)
    lo, hi = base.backfill_range(as_of, lookback)
    rows = base.inventory_rows(raw, lo, hi)
    wh.upsert_facts("inventory", rows, INVENTORY_KEY)
    stored = wh.read_facts("inventory", rows.schema).where(F.col("date").between(lo, hi))
    wh.upsert_facts("inventory_mart", marts.inventory_mart(stored, raw.storage_catalog, raw.product_catalog,
                                                           raw.category_catalog), INVENTORY_KEY)


def append_dataset_profiles(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF,
                            warehouse: Warehouse | None = None) -> None:
    """Append this run's per-series profiles to the profiles table; keyed by
    (branch, product_id, profile_date), so rerunning a day replaces its rows."""
    wh = warehouse or default_warehouse(spark, data_dir)
    a = as_date(as_of)
    rows = series.series_rows(base.sales_mart(base.Raw(spark, data_dir), a - dt.timedelta(days=730), a))
    wh.upsert("dataset_profiles", series.dataset_profile(rows, a), ["branch", "product_id", "profile_date"])


def series_model_choice(spark: SparkSession, data_dir: str, first_start, last_month: str, as_of=base.DEFAULT_AS_OF,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Choose a forecast model per series by its errors in all rolling windows and store the choice.

    Returns the stored rows: ``model``, its ``error``, that of repeating the last
    month, and ``next_units``, the model's forecast for the 30 days after ``as_of``.
    """
    raw, last = base.Raw(spark, data_dir), as_date(as_of)
    wh = warehouse or default_warehouse(spark, data_dir)
    rows = series.series_rows(base.sales_mart(raw, as_of=as_of))
    starts = series.window_starts(first_start, last_month)
    latest = last - dt.timedelta(days=TRAINING_DAYS - 1)
    # The window up to today has no true units yet, but the sales are gathered once for all.
    wh.replace("series_forecasts", evaluation.window_forecasts(
        rows, raw.client_catalog, list(dict.fromkeys([*starts, latest])), TRAINING_DAYS, rules=raw.forecast_rules, always=latest))
    forecasts = wh.read("series_forecasts", MODEL_FORECASTS_SCHEMA)
    wh.replace("series_models", evaluation.choose_models(forecasts, starts, latest))
    return wh.read("series_models", SERIES_MODELS_SCHEMA)


def quarantine_invoices_job(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> None:
    """Write the invoice lines whose date text does not read to their own table."""
    wh = warehouse or default_warehouse(spark, data_dir)
    wh.replace("invoice_quarantine", sales.quarantine_invoices(base.Raw(spark, data_dir).invoice_lines))


def rate_append_job(spark: SparkSession, data_dir: str, as_of, fetched: float | None = None,
                    warehouse: Warehouse | None = None) -> None:
    """Upsert today's fetched (or imputed) rate into the extracted-rates table.

    The warehouse copy is the table of record once it exists; the raw table
    seeds it on the first run.
    """
    raw = base.Raw(spark, data_dir)
    wh = warehouse or default_warehouse(spark, data_dir)
    current = wh.read("rates_extracted", RAW_SCHEMAS["rates_extracted"])
    if current.isEmpty():
        current = raw.rates_extracted
    wh.replace("rates_extracted", rates.append_daily_rate(current, as_of, fetched))


def purge_history_job(spark: SparkSession, data_dir: str, cut, warehouse: Warehouse | None = None) -> None:
    """Take the stock documents of the faulty run out of use: later refreshes leave them out."""
    raw = base.Raw(spark, data_dir)
    wh = warehouse or default_warehouse(spark, data_dir)
    kept = inventory.purge(raw.existence_history, raw.existence_snapshot, cut)
    gone = raw.existence_history.select("_id").join(kept.select("_id"), "_id", "left_anti").distinct()
    wh.replace("purged_documents", wh.read("purged_documents", PURGED_SCHEMA).union(gone).distinct())


def dashboard_views(spark: SparkSession, data_dir: str, start=base.WINDOW_START, end=base.WINDOW_END,
                    level: str = "product_id", branch: str | None = None) -> dict[str, DataFrame]:
    """Every dashboard table of one window from a single enriched window.

    The window rows are persisted (memory, spilling to disk) so the metrics
    share one computation; call ``unpersist()`` on ``views['sales_window']``
    when done.
    """
    from pyspark import StorageLevel
    from stockpulse.operators import dashboard
    raw = base.Raw(spark, data_dir)
    window = base.sales_window(raw, start, end).persist(StorageLevel.MEMORY_AND_DISK)
    return {
        "sales_window": window,
        "daily_units_by_element": dashboard.daily_units_by_element(window, level, branch),
        "daily_trend": dashboard.daily_trend(window, start, level, branch),
        "abc_classes": dashboard.abc_classes(window, level, branch),
        "top_n_daily_pairs": dashboard.top_n_daily_pairs(window, level),
        "iqr_outliers": dashboard.iqr_outliers(window),
        "state_sales_totals": dashboard.state_sales_totals(window, raw.branch_states),
        "element_summary": dashboard.element_summary(window, level, branch),
        "element_card": dashboard.element_card(window),
        "quantity_histogram": dashboard.quantity_histogram(window, branch),
        "period_units_by_element": dashboard.period_units_by_element(window, level, "weekly", branch),
    }


def series_views(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every per-series report from one computation of the series rows.

    The mart rows with a branch are persisted (memory, spilling to disk), so
    the monthly, weekly, velocity, summary, flow, forecast and check reports
    share one clean-sales pass; call ``unpersist()`` on ``views['rows']``
    when done.
    """
    from pyspark import StorageLevel
    from stockpulse.operators import forecast
    raw = base.Raw(spark, data_dir)
    rows = series.series_rows(base.sales_mart(raw, as_of=as_of)).persist(StorageLevel.MEMORY_AND_DISK)
    return {
        "rows": rows,
        "monthly_totals": series.monthly_totals(rows),
        "weekly_totals": series.weekly_totals(rows),
        "sales_velocity": series.velocity(rows),
        "branch_month_summary": series.branch_month_summary(rows),
        "client_monthly_sales": series.client_monthly_sales(rows, raw.client_catalog),
        "flow_index": forecast.flow_index(rows),
        "heuristic_forecast": forecast.heuristic_forecast(rows, raw.client_catalog),
        "naive_forecast_metrics": forecast.naive_forecast_metrics(rows),
        "iqr_expectation": quality.iqr_expectation(rows, series.SERIES),
        "category_total_consistency": quality.category_total_consistency(rows),
    }
