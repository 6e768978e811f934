"""Statistical column expressions: Tukey fences, growth rate, signs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quartiles(col: str, accuracy: int | None = None) -> Column:
    """Array [q1, q3] of ``col``.

    Exact quartiles interpolate linearly between order statistics (as pandas
    and DuckDB ``quantile_cont`` do); the exact aggregate keeps a count per
    distinct value of the group, which stays small for unit quantities.  With
    ``accuracy`` the bounded-memory sketch ``percentile_approx`` is used
    instead, for very large groups.
    """
    if accuracy is None:
        return F.percentile(F.col(col).cast("double"), F.array(F.lit(0.25), F.lit(0.75)))
    return F.percentile_approx(F.col(col).cast("double"), F.array(F.lit(0.25), F.lit(0.75)),
                               accuracy).cast("array<double>")


def tukey_lower(q1: Column, q3: Column) -> Column:
    return q1 - F.lit(1.5) * (q3 - q1)


def tukey_upper(q1: Column, q3: Column) -> Column:
    return q3 + F.lit(1.5) * (q3 - q1)


def growth_rate(current: Column, previous: Column) -> Column:
    """Percent change rounded half away from zero; 0 when previous is 0."""
    return (
        F.when(current.isNull() | previous.isNull(), F.lit(None).cast("double"))
        .when(previous == 0, F.lit(0.0))
        .otherwise(F.round((current - previous) / previous * 100, 2))
    )


def sign(col: Column) -> Column:
    return F.signum(col)


def count_outside(rows, group: list[str], bounds, inside, value: str = "quantity"):
    """Rows per group whose ``value`` fails ``inside(value, lower, upper)``.

    The rows are first reduced to (group, value) -> count, combined
    map-side, so a hot group arrives as a handful of distinct values; only
    that small table meets the per-group bounds.
    """
    hist = rows.groupBy(*group, value).agg(F.count("*").alias("_c"))
    joined = hist.join(bounds.select(*group, "lower", "upper"), group)
    ok = inside(F.col(value), F.col("lower"), F.col("upper"))
    return joined.groupBy(*group).agg(
        F.coalesce(F.sum(F.when(~ok, F.col("_c"))), F.lit(0)).cast("bigint").alias("n_outside"))
