"""USD -> local exchange rates: the gap-free daily calendar and its upkeep.

The calendar has one row per day from ``RATE_CALENDAR_START`` to ``as_of``,
so its size is fixed by the two dates, not by the data; that bound is what
lets the sales jobs broadcast it.  The fills run as ordered windows over that
calendar only (about 365 rows per year).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.dates import as_date, day_range

RATE_CALENDAR_START = dt.date(2020, 1, 1)


def calendar_days(spark, start: dt.date, end: dt.date, name: str = "date") -> DataFrame:
    """One row per day in [start, end]."""
    return spark.range(1).select(F.explode(day_range(start, end)).alias(name))


def rates_clean(history: DataFrame, extracted: DataFrame, as_of, start=RATE_CALENDAR_START) -> DataFrame:
    """Daily rate for every day of [start, as_of].

    A day takes its historic rate, else its fetched rate when not null, else
    the last earlier filled rate (forward fill); days before the first known
    rate take that first rate (back fill).  Without any rate there are no rows.
    """
    as_of, start = as_date(as_of), as_date(start)
    spark = history.sparkSession
    days = calendar_days(spark, start, as_of)
    hist = history.where(F.col("date").between(start, as_of)).select("date", F.col("exchange_rate").alias("_hist"))
    fetched = (extracted.where(F.col("date").between(start, as_of) & F.col("exchange_rate").isNotNull())
               .select("date", F.col("exchange_rate").alias("_fetched")))
    known = (days.join(hist, "date", "left").join(fetched, "date", "left")
             .select("date", F.coalesce("_hist", "_fetched").alias("_known")))
    ordered = Window.orderBy("date")
    filled = known.select(
        "date",
        F.coalesce(
            F.last("_known", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
            F.first("_known", ignorenulls=True).over(ordered.rowsBetween(0, Window.unboundedFollowing)),
        ).alias("exchange_rate"),
    )
    return filled.where(F.col("exchange_rate").isNotNull())


def two_day_mean(rates: DataFrame) -> DataFrame:
    """Adds ``mean2``: mean of the day's and the previous day's rate."""
    w = Window.orderBy("date").rowsBetween(-1, 0)
    return rates.select("date", "exchange_rate", F.avg("exchange_rate").over(w).alias("mean2"))


def append_daily_rate(extracted: DataFrame, as_of, fetched: float | None = None) -> DataFrame:
    """The extracted-rates table after a keyed upsert of the row for ``as_of``.

    A fetched rate is stored with an empty fallback label.  Without one the
    rate is imputed from the rows dated before ``as_of``: the mean of the two
    latest (``average``) or the only one (``previous_rate``); with no earlier
    rate no row is added and the table is returned unchanged.
    """
    as_of = as_date(as_of)
    spark = extracted.sparkSession
    if fetched is not None:
        new = spark.createDataFrame([(as_of, float(fetched), "")], extracted.schema)
    else:
        latest_two = (extracted.where((F.col("date") < F.lit(as_of)) & F.col("exchange_rate").isNotNull())
                      .orderBy(F.col("date").desc()).limit(2))
        new = (latest_two.agg(F.avg("exchange_rate").alias("exchange_rate"), F.count("*").alias("_n"))
               .where(F.col("_n") > 0)
               .select(F.lit(as_of).alias("date"), "exchange_rate",
                       F.when(F.col("_n") >= 2, "average").otherwise("previous_rate").alias("fallback")))
    kept = extracted.join(new.select("date"), "date", "left_anti")
    return kept.unionByName(new)
