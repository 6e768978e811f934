"""Named jobs over a folder of raw tables.

Each function takes ``(spark, data_dir)`` plus keyword parameters with the
documented defaults and returns the result DataFrame (lazy).  Jobs with side
effects (upserts, appends) live in :mod:`stockpulse.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.dates import as_date
from stockpulse.operators import arima, dashboard, dimensions, evaluation, forecast, inventory, planning, rates, sales, series
from stockpulse.schemas import RAW_TABLES
from stockpulse.session import shared_dir
from stockpulse.sources.raw import read_as_stored, read_backup
from stockpulse.streaming import ingest
from stockpulse.plans.base import (
    DEFAULT_AS_OF, DAILY_LOOKBACK, BACKFILL_LOOKBACK, RATES_AS_OF, WINDOW_END, WINDOW_START, Raw, backfill_range,
    clean_rates, clean_sales, STOCK_WINDOW_END, STOCK_WINDOW_START, sales_mart,
)
from stockpulse.plans import base


# --- rates -----------------------------------------------------------------

def rates_clean(spark: SparkSession, data_dir: str, as_of=RATES_AS_OF) -> DataFrame:
    """Gap-free daily USD rate from 2020-01-01 to ``as_of``."""
    return clean_rates(Raw(spark, data_dir), as_of)


def rate_two_day_mean(spark: SparkSession, data_dir: str, as_of=RATES_AS_OF) -> DataFrame:
    """Cleaned daily rate with its two-day rolling mean."""
    return rates.two_day_mean(clean_rates(Raw(spark, data_dir), as_of))


def rate_daily_append(spark: SparkSession, data_dir: str, as_of=dt.date(2026, 1, 11),
                      fetched: float | None = None) -> DataFrame:
    """Extracted-rates table with today's fetched or imputed rate upserted."""
    return rates.append_daily_rate(Raw(spark, data_dir).rates_extracted, as_of, fetched)


# --- dimensions ------------------------------------------------------------

def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.category_dimension(Raw(spark, data_dir).category_catalog)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return dimensions.product_dimension(raw.product_catalog, raw.category_catalog)


def client_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.client_dimension(Raw(spark, data_dir).client_catalog)


def storage_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return dimensions.storage_dimension(raw.storage_catalog, raw.branch_states)


def storages_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.storages_by_branch(Raw(spark, data_dir).storage_catalog)


# --- sales -----------------------------------------------------------------

def sales_ingest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, lookback: int = DAILY_LOOKBACK) -> DataFrame:
    """Clean sales of the daily lookback window."""
    lo, hi = backfill_range(as_of, lookback)
    return clean_sales(Raw(spark, data_dir), lo, hi)


def sales_backfill(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                   lookback: int = BACKFILL_LOOKBACK) -> DataFrame:
    """Clean sales of the backfill window (the 'clean sales' of the marts)."""
    return sales_ingest(spark, data_dir, as_of, lookback)


def sales_load_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, lookback: int = BACKFILL_LOOKBACK) -> DataFrame:
    """What became of every invoice line in the backfill, per capture day."""
    raw, (lo, hi) = Raw(spark, data_dir), backfill_range(as_of, lookback)
    return sales.load_report(raw.invoice_lines, raw.product_catalog, clean_rates(raw, hi), lo, hi)


def full_sales_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clean sales of the present system and of the one before it.

    Products come from the earlier catalog where it lists them, and rates before
    the first day of the clean calendar from the earlier market rates.
    """
    raw = Raw(spark, data_dir)
    old = {name: read_backup(spark, data_dir, name) for name in ("legacy_invoice_lines", "legacy_products", "legacy_rates")}
    products = old["legacy_products"].unionByName(raw.product_catalog.join(old["legacy_products"].select("product_id"), "product_id", "left_anti"))
    closes = old["legacy_rates"].selectExpr("Date as date", "Close as exchange_rate")
    day_rates = clean_rates(raw, as_of).unionByName(sales.rates_until(closes, rates.RATE_CALENDAR_START))
    earlier = sales.earlier_sales(old["legacy_invoice_lines"], products, day_rates)
    return (sales_backfill(spark, data_dir, as_of).select(F.lit("current").alias("source"), "*")
            .unionByName(earlier.select(F.lit("legacy").alias("source"), "*")))


def invoice_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines whose date text does not read, with the reason."""
    return sales.quarantine_invoices(Raw(spark, data_dir).invoice_lines)


def sales_mart_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return base.sales_mart(Raw(spark, data_dir), as_of=as_of)


# --- dashboard over a sales window -------------------------------------------

def sales_window(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    return base.sales_window(Raw(spark, data_dir), start, end)


def sales_dashboard(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END, level: str = "product_id",
                    branch: str | None = None, elements: list[str] | None = None, include_outliers: bool = True) -> DataFrame:
    """The data of every chart of the sales tab, for chosen products or categories.

    Without a choice it shows the branch with most units and what that branch sells
    most.  The window is computed once and kept in the shared folder for all charts.
    """
    raw = Raw(spark, data_dir)
    shared_dir(spark)
    window = base.sales_window(raw, start, end)
    window = (window if include_outliers else window.where(~F.col("is_outlier"))).checkpoint()
    branch = branch or dashboard.best_branch(window)
    if elements is None:
        here = window.where(F.col("branch") == branch)
        source = base.sales_mart(raw) if branch and here.isEmpty() else here
        top = dashboard.top_element(source.where(F.col("branch") == branch), start, end).where(F.col("level") == level).first()
        elements = [top["element"]] if top else []
    return dashboard.sales_panels(window, raw.branch_states, branch, list(elements), level)


def daily_units_by_element(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END,
                           level: str = "product_id", branch: str | None = None,
                           include_outliers: bool = True) -> DataFrame:
    window = base.sales_window(Raw(spark, data_dir), start, end)
    return dashboard.daily_units_by_element(window, level, branch, include_outliers)


def daily_trend(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END,
                level: str = "product_id", branch: str | None = None) -> DataFrame:
    window = base.sales_window(Raw(spark, data_dir), start, end)
    return dashboard.daily_trend(window, start, level, branch)


def abc_classes(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END,
                level: str = "product_id", branch: str | None = None) -> DataFrame:
    window = base.sales_window(Raw(spark, data_dir), start, end)
    return dashboard.abc_classes(window, level, branch)


def top_n_daily_pairs(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END,
                      level: str = "product_id", n: int = 5) -> DataFrame:
    window = base.sales_window(Raw(spark, data_dir), start, end)
    return dashboard.top_n_daily_pairs(window, level, n)


def iqr_outliers(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    raw = Raw(spark, data_dir)
    return dashboard.iqr_outliers(base.sales_mart(raw, start, end), products=raw.product_catalog)


def approx_iqr_outliers(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END,
                        accuracy: int = 10_000) -> DataFrame:
    """As iqr_outliers with sketch quartiles (bounded memory per product)."""
    raw = Raw(spark, data_dir)
    return dashboard.iqr_outliers(base.sales_mart(raw, start, end), accuracy=accuracy, products=raw.product_catalog)


def state_sales_totals(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    raw = Raw(spark, data_dir)
    return dashboard.state_sales_totals(base.sales_mart(raw, start, end), raw.branch_states)


def element_summary(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END,
                    level: str = "product_id", branch: str | None = None) -> DataFrame:
    raw = Raw(spark, data_dir)
    return dashboard.element_summary(base.sales_mart(raw, start, end), level, branch)


def sales_kpis(spark: SparkSession, data_dir: str, start=WINDOW_START, branch: str | None = None) -> DataFrame:
    s = as_date(start)
    raw = Raw(spark, data_dir)
    mart = base.sales_mart(raw, s - dt.timedelta(days=dashboard.KPI_PERIOD_DAYS),
                           s + dt.timedelta(days=dashboard.KPI_PERIOD_DAYS))
    return dashboard.sales_kpis(mart, s, branch)


def top_element(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    raw = Raw(spark, data_dir)
    return dashboard.top_element(base.sales_mart(raw, as_of=as_of), start, end)


def most_frequent_branch(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.most_frequent_branch(base.sales_mart(Raw(spark, data_dir), as_of=as_of))


def element_card(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    return dashboard.element_card(base.sales_mart(Raw(spark, data_dir), start, end))


def filter_options(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.filter_options(base.sales_mart(Raw(spark, data_dir), as_of=as_of))


def quantity_histogram(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END,
                       branch: str | None = None) -> DataFrame:
    return dashboard.quantity_histogram(base.sales_mart(Raw(spark, data_dir), start, end), branch)


# --- inventory ---------------------------------------------------------------

def existence_capture(spark: SparkSession, data_dir: str, as_of=dt.date(2026, 1, 1)) -> DataFrame:
    """Stock-history documents of ``as_of`` captured from the snapshot (none when done)."""
    raw = Raw(spark, data_dir)
    return inventory.capture(raw.existence_snapshot, raw.existence_history, as_of)


def inventory_ingest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     lookback: int = base.INVENTORY_LOOKBACK) -> DataFrame:
    lo, hi = backfill_range(as_of, lookback)
    return base.inventory_rows(Raw(spark, data_dir), lo, hi)


def inventory_backfill(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       lookback: int = base.INVENTORY_BACKFILL_LOOKBACK) -> DataFrame:
    return inventory_ingest(spark, data_dir, as_of, lookback)


def inventory_mart_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return base.inventory_mart(Raw(spark, data_dir), as_of=as_of)


def existence_purge(spark: SparkSession, data_dir: str, cut=dt.date(2025, 11, 20)) -> DataFrame:
    raw = Raw(spark, data_dir)
    return inventory.purge(raw.existence_history, raw.existence_snapshot, cut)


def inventory_densify(spark: SparkSession, data_dir: str, start=STOCK_WINDOW_START,
                      end=STOCK_WINDOW_END) -> DataFrame:
    raw = Raw(spark, data_dir)
    lo, hi = base.picked_range(backfill_range(DEFAULT_AS_OF, base.INVENTORY_BACKFILL_LOOKBACK), start, end)
    return inventory.densify(base.inventory_rows(raw, lo, hi), raw.storage_catalog, start, end)


def _stock_window(raw: Raw, start, end, branch=None, elements=None) -> DataFrame:
    return inventory.inventory_window(base.inventory_mart(raw, start, end), raw.branch_states, start, end,
                                      branch, elements)


def inventory_window(spark: SparkSession, data_dir: str, start=STOCK_WINDOW_START, end=STOCK_WINDOW_END,
                     branch: str | None = None, elements: list[str] | None = None) -> DataFrame:
    return _stock_window(Raw(spark, data_dir), start, end, branch, elements)


def daily_stock_by_element(spark: SparkSession, data_dir: str, start=STOCK_WINDOW_START, end=STOCK_WINDOW_END,
                           branch: str | None = None, level: str = "product_id") -> DataFrame:
    return inventory.daily_stock_by_element(_stock_window(Raw(spark, data_dir), start, end, branch), level)


def state_stock_totals(spark: SparkSession, data_dir: str, start=STOCK_WINDOW_START, end=STOCK_WINDOW_END,
                       branch: str | None = None) -> DataFrame:
    raw = Raw(spark, data_dir)
    return inventory.state_stock_totals(_stock_window(raw, start, end, branch), raw.branch_states, end)


def inventory_kpis(spark: SparkSession, data_dir: str, start=STOCK_WINDOW_START, end=STOCK_WINDOW_END,
                   branch: str | None = None) -> DataFrame:
    return inventory.inventory_kpis(_stock_window(Raw(spark, data_dir), start, end, branch))


def supplied_stock(spark: SparkSession, data_dir: str, start=STOCK_WINDOW_START, end=STOCK_WINDOW_END,
                   branch: str | None = None) -> DataFrame:
    return inventory.supplied_stock(_stock_window(Raw(spark, data_dir), start, end, branch))


def inventory_turnover(spark: SparkSession, data_dir: str, start=STOCK_WINDOW_START,
                       end=STOCK_WINDOW_END) -> DataFrame:
    raw = Raw(spark, data_dir)
    return inventory.inventory_turnover(base.sales_mart(raw, start, end), base.inventory_mart(raw, start, end))


# --- stock and sales side by side ---------------------------------------------

def _captures(raw: Raw, as_of=DEFAULT_AS_OF) -> DataFrame:
    return planning.capture_dates(raw.existence_history, *backfill_range(as_of, base.INVENTORY_BACKFILL_LOOKBACK))


def replenishment_plan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, window: int = 30) -> DataFrame:
    """What each branch needs to restock and how long its stock will last."""
    raw, last = Raw(spark, data_dir), as_date(as_of)
    sold = base.sales_mart(raw, last - dt.timedelta(days=window - 1), last)
    return planning.replenishment_plan(sold, base.inventory_mart(raw, as_of=as_of), _captures(raw, as_of), as_of, window)


def stock_transfers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, window: int = 30) -> DataFrame:
    """Units that branches with spare stock should send to those that run short."""
    return planning.stock_transfers(replenishment_plan(spark, data_dir, as_of, window))


def products_bought_together(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Products sold on the same invoices, and how much more often than by chance."""
    return planning.products_bought_together(base.sales_mart(Raw(spark, data_dir), as_of=as_of))


def stockout_periods(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Periods in which a branch ran out of a product it used to stock."""
    raw = Raw(spark, data_dir)
    return planning.stockout_periods(base.inventory_mart(raw, as_of=as_of), _captures(raw, as_of))


def category_tree_sales(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Units sold per category, alone and with its subcategories."""
    raw = Raw(spark, data_dir)
    return planning.category_tree_sales(base.sales_mart(raw, start, end), raw.product_catalog, raw.category_catalog)


def quantity_drift(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, recent: int = 30, base: int = 365) -> DataFrame:
    """How far each product's recent line quantities depart from the year before."""
    last = as_date(as_of)
    rows = sales_mart(Raw(spark, data_dir), last - dt.timedelta(days=recent + base - 1), last)
    return planning.quantity_drift(rows, last, recent, base)


def top_n_elements(spark: SparkSession, data_dir: str, start=dt.date(2025, 1, 1), end=WINDOW_END, level: str = "product_id",
                   elements: list[str] | None = None, n: int = 5) -> DataFrame:
    """Best or worst products, categories, branches or clients by monthly units and by profit."""
    return dashboard.top_n_elements(base.sales_mart(Raw(spark, data_dir), start, end), level, elements, n)


# --- data quality ------------------------------------------------------------

def _raw_tables(raw: Raw) -> dict[str, DataFrame]:
    return {name: getattr(raw, name) for name in RAW_TABLES}


# --- series ------------------------------------------------------------------

SERIES_START, SERIES_END = dt.date(2025, 1, 1), dt.date(2025, 12, 31)


def _series(raw: Raw, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    return series.series_rows(base.sales_mart(raw, start, end, as_of))


def monthly_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return series.monthly_totals(_series(Raw(spark, data_dir), as_of=as_of))


def weekly_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return series.weekly_totals(_series(Raw(spark, data_dir), as_of=as_of))


def series_dataset_export(spark: SparkSession, data_dir: str, start=dt.date(2021, 1, 1),
                          end=DEFAULT_AS_OF) -> DataFrame:
    return series.export_rows(_series(Raw(spark, data_dir), start, end), start, end)


def dense_daily_series(spark: SparkSession, data_dir: str, start=SERIES_START, end=SERIES_END) -> DataFrame:
    return series.dense_daily(_series(Raw(spark, data_dir), start, end), start, end)


def period_target_series(spark: SparkSession, data_dir: str, start=SERIES_START, end=SERIES_END,
                         frequency: str = "monthly") -> DataFrame:
    return series.period_target(_series(Raw(spark, data_dir), start, end), start, end, frequency)


def train_test_split(spark: SparkSession, data_dir: str, start=SERIES_START, window: int = 180,
                     horizon: int = 30) -> DataFrame:
    s = as_date(start)
    e = s + dt.timedelta(days=window + horizon - 1)
    return series.train_test(_series(Raw(spark, data_dir), s, e), s, window, horizon)


def _series_days(spark: SparkSession, data_dir: str, start=SERIES_START, end=SERIES_END) -> DataFrame:
    return series.series_days(_series(Raw(spark, data_dir), start, end), start, end)


def series_differencing(spark: SparkSession, data_dir: str, d: int = 1) -> DataFrame:
    rows = _series(Raw(spark, data_dir), SERIES_START, SERIES_END)
    return series.differences(rows, SERIES_START, SERIES_END, d)


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.autocorrelation(_series_days(spark, data_dir))


def series_partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.partial_autocorrelation(_series_days(spark, data_dir))


def series_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _series(Raw(spark, data_dir), SERIES_START, SERIES_END)
    return series.standardise(rows, SERIES_START, SERIES_END)


def rolling_window_assignment(spark: SparkSession, data_dir: str, first_start=dt.date(2021, 1, 1),
                              last_month: str = "2025-12", as_of=DEFAULT_AS_OF) -> DataFrame:
    return series.rolling_windows(_series(Raw(spark, data_dir), as_of=as_of), first_start, last_month)


def sales_velocity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return series.velocity(_series(Raw(spark, data_dir), as_of=as_of))


def branch_month_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return series.branch_month_summary(_series(Raw(spark, data_dir), as_of=as_of))


def dataset_profile(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = as_date(as_of)
    rows = _series(Raw(spark, data_dir), a - dt.timedelta(days=730), a)
    return series.dataset_profile(rows, a)


def client_monthly_sales(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    raw = Raw(spark, data_dir)
    return series.client_monthly_sales(_series(raw, as_of=as_of), raw.client_catalog)


def monthly_row_means(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean number of sales rows per month of each series, of all and of registered clients."""
    raw = Raw(spark, data_dir)
    return series.monthly_row_means(_series(raw, as_of=as_of), raw.client_catalog)


def flow_index(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return forecast.flow_index(_series(Raw(spark, data_dir), as_of=as_of))


def naive_forecast_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return forecast.naive_forecast_metrics(_series(Raw(spark, data_dir), as_of=as_of))


def heuristic_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule-based next-month units per series from its latest four months."""
    raw = Raw(spark, data_dir)
    return forecast.heuristic_forecast(_series(raw, as_of=as_of), raw.client_catalog)


# --- streaming ---------------------------------------------------------------

def stream_sales_ingest(spark: SparkSession, data_dir: str, rates_as_of=base.RATES_AS_OF) -> DataFrame:
    """Clean sales table after streaming every available invoice line."""
    root = ingest.run_sales_stream(spark, data_dir, as_date(rates_as_of))
    return ingest.stream_sales_table(spark, root)


def stream_daily_units(spark: SparkSession, data_dir: str, rates_as_of=base.RATES_AS_OF) -> DataFrame:
    """Units per (product, date) kept current by the invoice stream."""
    root = ingest.run_sales_stream(spark, data_dir, as_date(rates_as_of))
    return ingest.stream_daily_table(spark, root)


def stream_closed_days(spark: SparkSession, data_dir: str, rates_as_of=base.RATES_AS_OF) -> DataFrame:
    """Units per product and day, for the days that no line can change any more."""
    return ingest.closed_days_table(spark, ingest.run_closed_days(spark, data_dir, as_date(rates_as_of)))


def stream_late_lines(spark: SparkSession, data_dir: str, rates_as_of=base.RATES_AS_OF) -> DataFrame:
    """Invoice lines that the sales stream leaves out as too late, per event date."""
    return ingest.stream_late_table(spark, ingest.run_sales_stream(spark, data_dir, as_date(rates_as_of)))


def stream_inventory_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory table after streaming every available stock document."""
    root = ingest.run_inventory_stream(spark, data_dir)
    return ingest.stream_inventory_table(spark, root)


def top_products_by_branch(spark: SparkSession, data_dir: str, n: int = 10, best: bool = True, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Best (or worst) n physical products by units sold in each branch."""
    return dashboard.top_products_by_branch(base.sales_mart(Raw(spark, data_dir), as_of=as_of), n, best)


# --- forecasts ---------------------------------------------------------------

def arima_forecast(spark: SparkSession, data_dir: str, start=SERIES_START, window: int = 180, horizon: int = 30,
                   p: int = 2, d: int = 1, q: int = 1) -> DataFrame:
    """ARIMA forecast of each dense daily series trained on [start, start+W),
    with the training days echoed and a 95% interval on forecast days."""
    s = as_date(start)
    train_end = s + dt.timedelta(days=window - 1)
    dense = series.dense_daily(_series(Raw(spark, data_dir), s, train_end), s, train_end)
    return arima.arima_per_series(dense, series.SERIES, train_end, horizon, p, d, q)


def forecast_evaluation(spark: SparkSession, data_dir: str, start=SERIES_START, window: int = 180,
                        horizon: int = 30, p: int = 2, d: int = 1, q: int = 1, config=None) -> DataFrame:
    """Per series test scores of the ARIMA forecast and the rmse <= 3 gate.

    ``config`` (an :class:`~stockpulse.plans.config.ExperimentConfig`) overrides
    the start, window, horizon, order and target frequency, and names the model.
    Its dates may be ``oldest`` and ``latest``, the first and last day with sales;
    sales after its end are left out.  Models other than ARIMA forecast the units
    of the test days as a whole.
    """
    frequency, model, end, raw = "daily", "arima", None, Raw(spark, data_dir)
    if config is not None:
        start, end, window, horizon, (p, d, q), frequency, model = (
            config.start, config.end, config.window, config.horizon, config.order, config.frequency, evaluation.model(config.model))
        if "oldest" in (start, end) or "latest" in (start, end):
            known = dict(zip(("oldest", "latest"), _series(raw).agg(F.min("date"), F.max("date")).first()))
            start, end = known.get(start, start), known.get(end, end)
            if start is None or end is None:
                start = end = DEFAULT_AS_OF  # no sales, no rows
    s = as_date(start)
    e = s + dt.timedelta(days=window + horizon - 1)
    rows = _series(raw, s, min(e, as_date(end) or e))
    if model != "arima":
        return evaluation.evaluate_model(rows, raw.client_catalog, model, s, window, horizon, (p, d, q))
    return evaluation.evaluate_split(rows, s, window, horizon, (p, d, q), frequency=frequency)


def forecast_error_distribution(spark: SparkSession, data_dir: str, first_start=dt.date(2021, 1, 1),
                                last_month: str = "2025-12", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Spread of a stand-in forecast's errors per branch, over all series and rolling windows."""
    return evaluation.error_distribution(_series(Raw(spark, data_dir), as_of=as_of), first_start, last_month)


def rolling_origin_evaluation(spark: SparkSession, data_dir: str, first_start=dt.date(2021, 1, 1),
                              last_month: str = "2025-12", part: str = "periods", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Heuristic against ARIMA over rolling seven-month windows; ``part`` picks
    periods, series, totals, distribution or ranking."""
    raw = Raw(spark, data_dir)
    report = evaluation.rolling_origin(_series(raw, as_of=as_of), raw.client_catalog, first_start, last_month)
    return report[part]


def series_model_choice(spark: SparkSession, data_dir: str, first_start=dt.date(2021, 1, 1), last_month: str = "2025-12",
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """The forecast model with the least held-out error of each series, and its forecast of the next 30 days."""
    from stockpulse.plans import jobs
    return jobs.series_model_choice(spark, data_dir, first_start, last_month, as_of)


# --- jobs with side effects ----------------------------------------------------

def nightly_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the nightly refresh into the warehouse and return the last 30 days of the sales mart."""
    from stockpulse.plans import jobs
    return jobs.nightly_refresh(spark, data_dir, as_of)


def legacy_backup_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the earlier system's backup into the raw layer; one row per record written."""
    from stockpulse.plans import jobs
    return jobs.legacy_backup_import(spark, data_dir)


def period_units_by_element(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END,
                            level: str = "product_id", frequency: str = "weekly",
                            branch: str | None = None) -> DataFrame:
    """Weekly or monthly units per product or category in a window (sales chart)."""
    return dashboard.period_units_by_element(base.sales_mart(Raw(spark, data_dir), start, end), level, frequency,
                                             branch)


def branch_kpis(spark: SparkSession, data_dir: str, start=WINDOW_START) -> DataFrame:
    """Period-over-period KPIs of every branch in one pass over the mart."""
    s = as_date(start)
    raw = Raw(spark, data_dir)
    mart = base.sales_mart(raw, s - dt.timedelta(days=dashboard.KPI_PERIOD_DAYS),
                           s + dt.timedelta(days=dashboard.KPI_PERIOD_DAYS))
    return dashboard.sales_kpis(mart.where(base.F.col("branch").isNotNull()), s, by=["branch"])
