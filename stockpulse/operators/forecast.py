"""Forecast inputs and scores: sales-flow codes, month-end estimates and
error metrics, all per series as grouped Spark plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.dates import as_date
from stockpulse.operators.series import SERIES

# Month-end scaling factor of the latest month's units (the documented l = 8.4).
MONTH_END_FACTOR = 8.4
FLOW_MONTHS = 4


def flow_letter(earlier: F.Column, later: F.Column) -> F.Column:
    """'S' when sales rise, 'E' when equal, 'B' when they fall."""
    return F.when(later > earlier, "S").when(later == earlier, "E").otherwise("B")


def flow_index(rows: DataFrame, factor: float = MONTH_END_FACTOR, keys: list[str] = SERIES) -> DataFrame:
    """Per series: units of the four calendar months ending with the last
    sale's month (null when a month has no rows), the month-end estimate
    floor(factor * q3) and the flow code of the consecutive changes."""
    monthly = rows.groupBy(*keys, F.trunc("date", "month").alias("_m")).agg(
        F.sum("quantity").alias("_u"), F.max("date").alias("_last_in_month"))
    # one month -> units map per series (at most one entry per calendar month) and its last sale date
    per = monthly.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_m", "_u"))).alias("_months"),
                                     F.max("_last_in_month").alias("last_date"))
    last_month = F.trunc("last_date", "month")
    q = [F.col("_months")[F.add_months(last_month, i - (FLOW_MONTHS - 1))].cast("bigint").alias(f"q{i}")
         for i in range(FLOW_MONTHS)]
    per = per.select(*keys, "last_date", *q)
    est = F.floor(F.lit(float(factor)) * F.col("q3").cast("double")).cast("bigint")
    per = per.withColumn("estimate", est)
    seq = F.filter(F.array("q0", "q1", "q2", "estimate"), lambda x: x.isNotNull())
    letters = F.transform(F.sequence(F.lit(1), F.greatest(F.size(seq) - 1, F.lit(1))),
                          lambda i: F.when(F.size(seq) > 1, flow_letter(F.element_at(seq, i), F.element_at(seq, i + 1))))
    code = F.array_join(F.filter(letters, lambda x: x.isNotNull()), "")
    remaining = F.datediff(F.last_day("last_date"), F.col("last_date")).cast("int")
    return per.select(*keys, "last_date", "q0", "q1", "q2", "q3", "estimate", code.alias("flow_code"),
                      remaining.alias("remaining_days"))


def score(pairs: DataFrame, keys: list[str], order: str, pred: str = "p", true: str = "y") -> DataFrame:
    """mae, mfe, rmse and directional accuracy per ``keys`` over ordered
    (prediction, truth) pairs; da is null with fewer than two pairs."""
    w = Window.partitionBy(*keys).orderBy(order)
    err = F.col(pred) - F.col(true)
    same = (F.signum(F.col(pred) - F.lag(pred).over(w)) == F.signum(F.col(true) - F.lag(true).over(w)))
    with_dir = pairs.select(*keys, err.alias("_e"), same.alias("_same"))
    agg = with_dir.groupBy(*keys).agg(
        F.count("*").alias("n"), F.avg(F.abs("_e")).alias("mae"), F.avg("_e").alias("mfe"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        F.count_if(F.col("_same")).alias("_hits"), F.count("_same").alias("_pairs"))
    da = F.when(F.col("_pairs") > 0, F.col("_hits") / F.col("_pairs"))
    return agg.select(*keys, "n", "mae", "mfe", "rmse", da.alias("da"))


def monthly_arrays(rows: DataFrame, last_month: dt.date) -> DataFrame:
    """Per series: ``_y``, units of every month from its first month with
    rows to ``last_month`` (0 for months without rows).  The month -> units
    map of a series has at most one entry per calendar month."""
    monthly = (rows.groupBy(*SERIES, F.trunc("date", "month").alias("month"))
               .agg(F.sum("quantity").cast("bigint").alias("y"))
               .where(F.col("month") <= F.lit(last_month)))
    maps = monthly.groupBy(*SERIES).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "y"))).alias("_m"), F.min("month").alias("_first"))
    months = F.sequence(F.col("_first"), F.lit(last_month), F.expr("interval 1 month"))
    return maps.select(*SERIES, F.transform(months, lambda m: F.coalesce(F.col("_m")[m], F.lit(0).cast("bigint")))
                       .alias("_y"))


def naive_forecast_metrics(rows: DataFrame, last_month="2025-12-01") -> DataFrame:
    """Scores of the previous-month forecast p_t = y_(t-1) per series,
    computed on each series' short array of monthly units."""
    arrays = monthly_arrays(rows, as_date(last_month)).withColumn("n", (F.size("_y") - 1).cast("bigint"))
    y = F.col("_y")

    def err(i):
        return (F.get(y, i - 1) - F.get(y, i)).cast("double")

    def total(expr, first):
        return F.aggregate(F.sequence(F.lit(first), F.col("n").cast("int")), F.lit(0.0), lambda a, i: a + expr(i))

    def same_direction(i):
        up_p = F.signum(F.get(y, i - 1) - F.get(y, i - 2))
        up_y = F.signum(F.get(y, i) - F.get(y, i - 1))
        return F.when(up_p == up_y, F.lit(1.0)).otherwise(F.lit(0.0))

    scored = arrays.where(F.col("n") >= 1).select(
        *SERIES, "n",
        (total(lambda i: F.abs(err(i)), 1) / F.col("n")).alias("mae"),
        (total(err, 1) / F.col("n")).alias("mfe"),
        F.sqrt(total(lambda i: err(i) * err(i), 1) / F.col("n")).alias("rmse"),
        F.when(F.col("n") >= 2, total(same_direction, 2) / (F.col("n") - 1)).alias("da"))
    return scored


# --- rule-based next-month forecast ----------------------------------------
#
# The index sum picks a plausible unit figure for the coming month from the
# four monthly totals q0..q3 (q3 = current, partial month), the month-end
# estimate and the flow code, depending on how far into the month the last
# sale is.  Early in a month the partial total says little, so the code's
# shape decides; later the current month's run rate takes over.
EARLY_DAY, MID_DAY, LATE_DAY = 8, 15, 21
FULL_MONTH_DAYS = 30
SMALL_ESTIMATE = 6  # estimates below this are not scaled by the days left


def index_sum(q0, q1, q2, q3, estimate, code, day) -> F.Column:
    """Rule table of the index-sum estimator (months without rows count 0)."""
    q = [F.coalesce(x, F.lit(0)).cast("double") for x in (q0, q1, q2, q3)]
    est = F.coalesce(estimate, F.lit(0)).cast("double")
    last, middle = F.substring(code, 3, 1), F.substring(code, 2, 1)
    early = (F.when((last == "S") & (middle == "S"), F.greatest(*q))
             .when(last == "S", est)
             .when(last == "E", q[2])
             .otherwise((q[2] + est) / 2))
    rule = (F.when(day <= EARLY_DAY, early)
            .when(day <= MID_DAY, (q[2] + est) / 2)
            .when(day <= LATE_DAY, F.when(q[3] >= q[2], (q[3] + est) / 2).otherwise(q[2]))
            .otherwise(q[3]))
    return rule


def rule_sheet(rules: DataFrame) -> DataFrame:
    """The rules of each flow code as one row: ``code`` and ``sheet``, in the order they are tried."""
    fields = ["step", "rule_id", "first_day", "last_day", "test", "weights"]
    return rules.groupBy(F.upper(F.trim("flow_code")).alias("code")).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("sheet"))


def _weighted(factors: F.Column, values: F.Column) -> F.Column:
    """Sum of products; a missing factor counts 0."""
    products = F.zip_with(factors, values, lambda a, b: F.coalesce(a.cast("double"), F.lit(0.0)) * b)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def rule_columns(q: list[F.Column], last_date: F.Column, best_client: F.Column, factor: float = MONTH_END_FACTOR,
                 sheet: F.Column | None = None) -> tuple[F.Column, F.Column]:
    """(index sum, next-month prediction) from the units of the last four months.

    The first rule of the ``sheet`` that fits the day and the figures gives the
    index sum, the built-in table where none does or there is no sheet.
    Gate: more than two of the four months sold at least one unit, or a
    registered client bought at least two units in one of them; otherwise
    the prediction is 0.  The index sum is scaled by the days left in the
    month (small figures are kept whole) and floored at 0.
    """
    q = [F.coalesce(x, F.lit(0)).cast("double") for x in q]
    estimate, day = F.floor(F.lit(float(factor)) * q[3]).cast("double"), F.dayofmonth(last_date)
    months = [*q[:3], estimate]
    isum = index_sum(*q, estimate, F.concat(*[flow_letter(a, b) for a, b in zip(months, months[1:])]), day)
    if sheet is not None:
        values = F.array(*q, estimate, F.lit(1.0))
        fitting = F.filter(sheet, lambda r: (day >= r["first_day"]) & (day <= r["last_day"])
                           & (r["test"].isNull() | (_weighted(r["test"], values) >= 0)))
        isum = F.coalesce(_weighted(F.get(fitting, 0)["weights"], values) / 100, isum)
    selling = sum((F.when(x >= 1, 1).otherwise(0) for x in q), F.lit(0))
    first = F.when((selling > 2) | (F.coalesce(best_client, F.lit(0)) >= 2), isum).otherwise(F.lit(0.0))
    rem = F.datediff(F.last_day(last_date), last_date)
    adjusted = (F.when(rem == 0, F.lit(0.0))
                .when((rem < FULL_MONTH_DAYS) & (first < SMALL_ESTIMATE), first)
                .otherwise(F.floor(first * rem / FULL_MONTH_DAYS).cast("double")))
    return isum, F.greatest(adjusted, F.lit(0.0))


def heuristic_forecast(rows: DataFrame, clients: DataFrame, factor: float = MONTH_END_FACTOR,
                       keys: list[str] = SERIES) -> DataFrame:
    """Next-month unit prediction per series from its flow index (see :func:`rule_columns`).

    A month without rows counts as 0, also in the code of the rule.
    """
    flow = flow_index(rows, factor, keys)
    from stockpulse.operators.series import client_monthly_sales
    client = client_monthly_sales(rows, clients, keys).withColumn("_m", F.make_date("year", "month", F.lit(1)))
    recent_client = (client.join(flow.select(*keys, "last_date"), keys)
                     .where(F.months_between(F.trunc("last_date", "month"), "_m").between(0, FLOW_MONTHS - 1))
                     .groupBy(*keys).agg(F.max("client_units").alias("_best_client")))
    joined = flow.join(recent_client, keys, "left")
    isum, prediction = rule_columns([F.col(f"q{i}") for i in range(FLOW_MONTHS)], F.col("last_date"), F.col("_best_client"), factor)
    return joined.select(*keys, "last_date", "flow_code", "remaining_days", isum.alias("index_sum"), prediction.alias("prediction"))
