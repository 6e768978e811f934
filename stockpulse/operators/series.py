"""Per-(branch, product) unit series: calendar totals, dense daily grids,
splits, differences, autocorrelation and the evaluation windows.

A series is a (branch, product_id) pair of sales mart rows with a branch.
Dense grids are built from each series' own rows plus a generated calendar
and combined by one grouped sum, so no series ever meets another series'
days; windows run within one series (a few hundred rows).
"""

from __future__ import annotations

import datetime as dt
from calendar import monthrange
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions.dates import as_date, day_range, days_in_month, iso_week, iso_year
from stockpulse.functions.stats import count_outside, quartiles, tukey_lower, tukey_upper
from stockpulse.operators.joins import sized_broadcast

SERIES = ["branch", "product_id"]
MAX_ACF_LAG = 20


def series_rows(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("branch").isNotNull())


def with_calendar_fields(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
            .withColumn("iso_year", iso_year("date")).withColumn("week", iso_week("date")))


def monthly_totals(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(*SERIES, F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.sum("quantity").cast("bigint").alias("units")))


def weekly_totals(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(*SERIES, iso_year("date").alias("iso_year"), iso_week("date").alias("week"))
            .agg(F.sum("quantity").cast("bigint").alias("units")))


def export_rows(rows: DataFrame, start, end) -> DataFrame:
    """Series rows of [start, end] with calendar and ISO-week fields."""
    picked = rows.where(F.col("date").between(as_date(start), as_date(end)))
    return with_calendar_fields(picked).select(
        "branch", "product_id", "date", "quantity", "client_id", "cost", "folio", "year", "month", "iso_year", "week")


def _day_maps(rows: DataFrame, start, end, value: str, keys: list[str]) -> DataFrame:
    """Per series with a row in [start, end]: ``_days``, a day -> units map.

    It holds at most one entry per calendar day of the period, a size fixed
    by the parameters, not by the data.
    """
    start, end = as_date(start), as_date(end)
    day_range(start, end)
    daily = (rows.where(F.col("date").between(start, end))
             .groupBy(*keys, "date").agg(F.sum(value).cast("bigint").alias("y")))
    return daily.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("date", "y"))).alias("_days"))


def dense_daily(rows: DataFrame, start, end, value: str = "quantity", keys: list[str] = SERIES) -> DataFrame:
    """Zero-filled daily sums for each series with a row in [start, end]:
    the calendar exploded per series and looked up in its day map (one
    shuffle, no join)."""
    return _dense(_day_maps(rows, start, end, value, keys), start, end, keys)


def _dense(maps: DataFrame, start, end, keys: list[str] = SERIES) -> DataFrame:
    return maps.select(*keys, F.explode(day_range(as_date(start), as_date(end))).alias("date"), "_days").select(
        *keys, "date", F.coalesce(F.col("_days")[F.col("date")], F.lit(0)).cast("bigint").alias("y"))


def series_days(rows: DataFrame, start, end, value: str = "quantity", keys: list[str] = SERIES) -> DataFrame:
    """Per series with a row in [start, end]: ``_y``, the array of daily sums
    for every day of the period (0 when none), in date order."""
    values = F.transform(day_range(as_date(start), as_date(end)),
                         lambda d: F.coalesce(F.col("_days")[d], F.lit(0).cast("bigint")))
    return _day_maps(rows, start, end, value, keys).select(*keys, values.alias("_y"))


def period_target(rows: DataFrame, start, end, frequency: str = "monthly") -> DataFrame:
    """Dense daily grid whose value on a sale day is the series' total of
    that ISO week or calendar month (days inside [start, end] only), 0 on
    days without sales.  Period totals are window sums over the sale days
    of one series and period (at most 31 rows), then looked up per day."""
    return _dense(_period_maps(rows, start, end, frequency), start, end)


def _period_maps(rows: DataFrame, start, end, frequency: str) -> DataFrame:
    """:func:`_day_maps` with the total of its period for every sale day."""
    if frequency == "monthly":
        period = [F.trunc("date", "month")]
    elif frequency == "weekly":
        period = [iso_year("date"), iso_week("date")]
    else:
        raise ValueError("frequency must be 'weekly' or 'monthly'")
    start, end = as_date(start), as_date(end)
    daily = (rows.where(F.col("date").between(start, end))
             .groupBy(*SERIES, "date").agg(F.sum("quantity").cast("bigint").alias("y")))
    totals = daily.withColumn("t", F.sum("y").over(Window.partitionBy(*SERIES, *period)))
    return totals.groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(F.struct("date", "t"))).alias("_days"))


def train_test(rows: DataFrame, start, window: int, horizon: int, frequency: str = "daily", gathered: bool = False) -> DataFrame:
    """Each dense daily series split into ``window`` training days and ``horizon`` test days.

    With a weekly or monthly ``frequency`` the values are those of :func:`period_target`.
    ``gathered`` gives one row per series instead of one per day: ``train`` and ``test`` hold
    the days with sales, as ``day`` (counted from ``start``) and ``y``.
    """
    if window <= 0 or horizon <= 0:
        raise ValueError("window and horizon must be positive")
    start = as_date(start)
    end = start + dt.timedelta(days=window + horizon - 1)
    split_day = start + dt.timedelta(days=window)
    maps = _day_maps(rows, start, end, "quantity", SERIES) if frequency == "daily" else _period_maps(rows, start, end, frequency)
    if gathered:
        days = F.transform(F.map_entries("_days"), lambda x: F.struct(F.datediff(x["key"], F.lit(start)).alias("day"), x["value"].alias("y")))
        return maps.select(*SERIES, F.filter(days, lambda x: x["day"] < window).alias("train"), F.filter(days, lambda x: x["day"] >= window).alias("test"))
    dense = _dense(maps, start, end)
    return dense.withColumn("split", F.when(F.col("date") < F.lit(split_day), "train").otherwise("test"))


def differences(rows: DataFrame, start, end, d: int = 1) -> DataFrame:
    """d-th differences of each dense daily series, in date order, from the
    series' (d+1)-th day: sum_i (-1)^i C(d, i) y[t-i], each y looked up in
    the series' day map (days without sales are 0)."""
    if d < 1:
        raise ValueError("d must be at least 1")
    start, end = as_date(start), as_date(end)
    maps = _day_maps(rows, start, end, "quantity", SERIES)
    if start + dt.timedelta(days=d) > end:
        return maps.select(*SERIES, F.lit(None).cast("date").alias("date"), F.lit(None).cast("bigint").alias("value")).limit(0)
    coef = [((-1) ** i) * math.comb(d, i) for i in range(d + 1)]
    days = maps.select(*SERIES, "_days", F.explode(day_range(start + dt.timedelta(days=d), end)).alias("date"))
    y = [F.coalesce(F.col("_days")[F.date_sub("date", i)], F.lit(0)) for i in range(d + 1)]
    value = sum((F.lit(c) * y[i] for i, c in enumerate(coef)), F.lit(0))
    return days.select(*SERIES, "date", value.cast("bigint").alias("value"))


def acf_values(y: np.ndarray, max_lag: int = MAX_ACF_LAG) -> list[float | None]:
    """acf(0..min(max_lag, n-1)) of one series; nulls when it is constant."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    lags = min(max_lag, n - 1) + 1
    c = y - y.mean()
    s0 = float(np.dot(c, c))
    if s0 == 0:
        return [None] * lags
    return [float(np.dot(c[:n - k], c[k:]) / s0) for k in range(lags)]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _acf_of_series(values: pd.Series) -> pd.Series:
    return values.apply(acf_values)


def autocorrelation(days: DataFrame, max_lag: int = MAX_ACF_LAG) -> DataFrame:
    """acf(k), k = 0..max_lag (k < n), per series; null for a constant series.

    Each series' array of daily values (one value per day of the period) is
    handed to numpy in Arrow batches; no sort or window over the dense rows.
    """
    arr = days.select(*SERIES, _acf_of_series("_y").alias("_acf"))
    return arr.select(*SERIES, F.posexplode("_acf").alias("lag", "acf")).select(
        *SERIES, F.col("lag").cast("int").alias("lag"), "acf")


def durbin_levinson(r: list[float | None], n_lags: int) -> list[float | None]:
    """PACF(1..n_lags) from autocorrelations r[0..]; null after a null input
    or a zero denominator."""
    out: list[float | None] = []
    phi: list[float] = []
    for k in range(1, n_lags + 1):
        if k >= len(r) or r[k] is None or (out and out[-1] is None):
            out.append(None)
            continue
        if k == 1:
            phi_kk = r[1]
            new = [phi_kk]
        else:
            num = r[k] - sum(phi[j] * r[k - 1 - j] for j in range(k - 1))
            den = 1.0 - sum(phi[j] * r[j + 1] for j in range(k - 1))
            if den == 0:
                out.append(None)
                continue
            phi_kk = num / den
            new = [phi[j] - phi_kk * phi[k - 2 - j] for j in range(k - 1)] + [phi_kk]
        phi = new
        out.append(float(phi_kk))
    return out


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _pacf_of_acf(acfs: pd.Series) -> pd.Series:
    def one(a):
        vals = [None if (v is None or (isinstance(v, float) and np.isnan(v))) else float(v) for v in a]
        if not vals or vals[0] is None:
            return [None] * MAX_ACF_LAG
        return durbin_levinson(vals, MAX_ACF_LAG)
    return acfs.apply(one)


def partial_autocorrelation(days: DataFrame) -> DataFrame:
    """PACF(1..20) per series by the Durbin-Levinson recursion over its acf
    (arrays of at most 21 values, in an Arrow-batched pandas UDF)."""
    arrays = days.select(*SERIES, _acf_of_series("_y").alias("_r"))
    pacf = arrays.select(*SERIES, (F.size("_r") - 1).alias("_max"),
                         F.posexplode(_pacf_of_acf("_r")).alias("_i", "pacf"))
    return pacf.select(*SERIES, (F.col("_i") + 1).cast("int").alias("lag"), "pacf").where(
        F.col("lag") <= F.col("_max"))


def standardise(rows: DataFrame, start, end) -> DataFrame:
    """z = (y - mean) / population std of each dense daily series (std 0
    taken as 1).  Mean and variance come from the series' day map (the
    days without sales add (0 - mean)^2 each), so no window or join runs
    over the dense rows."""
    start, end = as_date(start), as_date(end)
    n = (end - start).days + 1
    maps = _day_maps(rows, start, end, "quantity", SERIES)
    vals = F.map_values("_days")
    with_mean = maps.withColumn("_m", F.aggregate(vals, F.lit(0.0), lambda a, v: a + v) / n)
    sq = F.aggregate(vals, F.lit(0.0), lambda a, v: a + (v - F.col("_m")) * (v - F.col("_m")))
    zero_days = (F.lit(n) - F.size(vals)) * F.col("_m") * F.col("_m")
    var = (sq + zero_days) / n
    stats = with_mean.withColumn("_sd", F.when(var == 0, F.lit(1.0)).otherwise(F.sqrt(var)))
    days = stats.select(*SERIES, "_days", "_m", "_sd", F.explode(day_range(start, end)).alias("date"))
    y = F.coalesce(F.col("_days")[F.col("date")], F.lit(0)).cast("bigint")
    return days.select(*SERIES, "date", y.alias("y"), ((y - F.col("_m")) / F.col("_sd")).alias("z"))


WINDOW_MONTHS = 7


def window_starts(first_start, last_month: str) -> list[dt.date]:
    """First days of the seven-month windows that end by ``last_month``, a month apart."""
    first = as_date(first_start)
    year, month = (int(x) for x in last_month.split("-"))
    months = (year - first.year) * 12 + month - first.month + 1

    def after(k: int) -> dt.date:
        years, m = divmod(first.month - 1 + k, 12)
        return dt.date(first.year + years, m + 1, min(first.day, monthrange(first.year + years, m + 1)[1]))

    return [after(k) for k in range(months - WINDOW_MONTHS + 1)]


def rolling_windows(rows: DataFrame, first_start, last_month: str) -> DataFrame:
    """Each row once per seven-month window [s_k, s_k + 7 months) holding it,
    s_k = first_start + k months, k = 0..M-7 (M months up to last_month).

    Candidate windows are computed from the row's own date (at most seven),
    so this is a per-row explode, not a range join.
    """
    first_start = as_date(first_start)
    last_k = len(window_starts(first_start, last_month)) - 1
    if last_k < 0:
        return rows.limit(0).select(F.lit(None).cast("date").alias("window_start"), "branch", "product_id", "date",
                                    "quantity", "folio", "client_id")
    first = F.lit(first_start)
    m = (F.year("date") - first_start.year) * 12 + (F.month("date") - first_start.month)
    ks = F.filter(F.sequence(m - WINDOW_MONTHS, m),
                  lambda k: (k >= 0) & (k <= last_k))
    starts = F.transform(ks, lambda k: F.add_months(first, k))
    inside = F.filter(starts, lambda s: (F.col("date") >= s) & (F.col("date") < F.add_months(s, WINDOW_MONTHS)))
    return rows.select(F.explode(inside).alias("window_start"), "branch", "product_id", "date", "quantity", "folio",
                       "client_id")


def velocity(rows: DataFrame) -> DataFrame:
    per = monthly_totals(rows)
    days = days_in_month(F.make_date("year", "month", F.lit(1)))
    return per.select(*SERIES, "year", "month", "units", (F.col("units") / days).alias("daily_velocity"),
                      (F.col("units") * 7 / days).alias("weekly_velocity"))


def branch_month_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("branch", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
        F.sum(F.col("cost") * F.col("quantity")).alias("cost"),
        F.countDistinct("folio").alias("invoices"),
        F.countDistinct("client_id").alias("clients"),
        F.countDistinct("product_id").alias("products"),
    ).withColumn("margin", F.col("revenue") - F.col("cost")).select(
        "branch", "year", "month", "units", "revenue", "cost", "margin", "invoices", "clients", "products")


def dataset_profile(rows: DataFrame, as_of, days: int = 730) -> DataFrame:
    """Per series over [as_of - days, as_of]: counts, range, dates, monthly
    mean, outliers, mean gap between rows and mean cost."""
    as_of = as_date(as_of)
    recent = rows.where(F.col("date").between(as_of - dt.timedelta(days=days), as_of))
    q = quartiles("quantity")
    per = recent.groupBy(*SERIES).agg(
        F.count("*").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.min("quantity").alias("_lo"), F.max("quantity").alias("_hi"),
        F.min("date").alias("oldest_date"), F.max("date").alias("latest_sales_date"),
        F.avg("cost").alias("avg_cost"), q.alias("_q"))
    per = per.withColumn("lower", tukey_lower(F.col("_q")[0], F.col("_q")[1])) \
        .withColumn("upper", tukey_upper(F.col("_q")[0], F.col("_q")[1]))
    outliers = count_outside(recent, SERIES, per, lambda q, lo, hi: (q >= lo) & (q <= hi)) \
        .withColumnRenamed("n_outside", "number_of_outliers")
    months = (recent.groupBy(*SERIES, F.trunc("date", "month").alias("_m")).agg(F.sum("quantity").alias("_u"))
              .groupBy(*SERIES).agg(F.avg("_u").alias("month_avg_sales")))
    gap = F.when(F.col("total_sales") > 1,
                 F.datediff("latest_sales_date", "oldest_date") / (F.col("total_sales") - 1))
    return per.join(outliers, SERIES).join(months, SERIES).select(
        *SERIES, "total_sales", "total_units_sold",
        F.format_string("[ %d-%d ]", F.col("_lo"), F.col("_hi")).alias("sales_range"),
        "oldest_date", "latest_sales_date", "month_avg_sales", "number_of_outliers",
        gap.cast("double").alias("avg_sales_gap"), "avg_cost", F.lit(as_of).alias("profile_date"))


def client_monthly_sales(rows: DataFrame, clients: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Units and rows of registered clients per series and month (0 if none)."""
    known = sized_broadcast(clients.select(F.col("client_id").alias("_cid")).distinct())
    flagged = rows.join(known, rows["client_id"] == known["_cid"], "left")
    reg = F.col("_cid").isNotNull()
    return flagged.groupBy(*keys, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.coalesce(F.sum(F.when(reg, F.col("quantity"))), F.lit(0)).cast("bigint").alias("client_units"),
        F.count_if(reg).alias("client_rows"))


def monthly_row_means(rows: DataFrame, clients: DataFrame) -> DataFrame:
    """Mean number of rows per month with rows of each series, of all and of registered clients."""
    known = sized_broadcast(clients.select(F.col("client_id").alias("_cid")).distinct())
    monthly = (rows.join(known, rows["client_id"] == known["_cid"], "left").groupBy(*SERIES, F.trunc("date", "month").alias("_m"))
               .agg(F.count("*").alias("_n"), F.count("_cid").alias("_c")))
    return monthly.groupBy(*SERIES).agg(F.avg("_n").alias("avg_rows"), F.avg(F.when(F.col("_c") > 0, F.col("_c"))).alias("avg_client_rows"))
