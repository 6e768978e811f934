"""Commercial metrics over a window of sales mart rows (the dashboard's data).

``enrich_window`` builds the base rows once (state, income, per-product
outlier flag); every metric is a function of those rows and its parameters.
"""

from __future__ import annotations

import datetime as dt

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.dates import as_date
from stockpulse.functions.stats import count_outside, growth_rate, quartiles, tukey_lower, tukey_upper
from stockpulse.operators.dimensions import with_state
from stockpulse.operators.joins import sized_broadcast
from stockpulse.operators.ranking import global_top_k, running_total, top_k_per_group

ABC_LIMITS = (0.80, 0.95)  # cumulative-share limits of classes Alta and Media
ABC_CLASSES = ("Alta", "Media", "Baja")
HISTOGRAM_BINS = 100
KPI_PERIOD_DAYS = 30


def tukey_bounds(rows: DataFrame, group: list[str], value: str = "quantity",
                 accuracy: int | None = None) -> DataFrame:
    """Per group: n_rows, q1, q3 and the Tukey fences lower, upper."""
    q = quartiles(value, accuracy)
    agg = rows.groupBy(*group).agg(F.count("*").alias("n_rows"), q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return agg.select(*group, "n_rows", q1.alias("q1"), q3.alias("q3"),
                      tukey_lower(q1, q3).alias("lower"), tukey_upper(q1, q3).alias("upper"))


def window_rows(mart: DataFrame, start, end) -> DataFrame:
    return mart.where(F.col("date").between(as_date(start), as_date(end)))


def _per_product(bounds: DataFrame, products: DataFrame | None) -> DataFrame:
    """Broadcast a one-row-per-product table when the catalog bounds it;
    joining it back then never shuffles the rows of a hot product."""
    return bounds if products is None else sized_broadcast(bounds, bound_by=products)


def enrich_window(mart: DataFrame, branch_states: DataFrame, start, end,
                  accuracy: int | None = None, products: DataFrame | None = None) -> DataFrame:
    """Mart rows dated in [start, end] with state, income and ``is_outlier``.

    Quartiles are per product over the whole window (all branches).  They
    are computed by a grouped aggregate (combined map-side) and joined back;
    ``products`` (the catalog) bounds that table, so it is broadcast and a
    hot product is never gathered in one task.
    """
    rows = window_rows(mart, start, end)
    rows = with_state(rows, branch_states).withColumn("income", F.col("price") * F.col("quantity"))
    bounds = tukey_bounds(rows, ["product_id"], accuracy=accuracy).select("product_id", "lower", "upper")
    flagged = rows.join(_per_product(bounds, products), "product_id", "left")
    flag = (F.col("quantity") < F.col("lower")) | (F.col("quantity") > F.col("upper"))
    return flagged.withColumn("is_outlier", F.coalesce(flag, F.lit(False))).drop("lower", "upper")


def for_branch(rows: DataFrame, branch: str | None) -> DataFrame:
    return rows if branch is None else rows.where(F.col("branch") == branch)


def daily_units(rows: DataFrame, level: str) -> DataFrame:
    return (rows.groupBy(F.col(level).alias("element"), "date")
            .agg(F.sum("quantity").cast("bigint").alias("units")))


def daily_units_by_element(window: DataFrame, level: str = "product_id", branch: str | None = None,
                           include_outliers: bool = True) -> DataFrame:
    rows = for_branch(window, branch)
    if not include_outliers:
        rows = rows.where(~F.col("is_outlier"))
    return daily_units(rows, level)


def daily_trend(window: DataFrame, start, level: str = "product_id", branch: str | None = None) -> DataFrame:
    """Least-squares line of daily units on days since ``start`` per element."""
    daily = daily_units(for_branch(window, branch), level)
    x = F.datediff(F.col("date"), F.lit(as_date(start))).cast("double")
    y = F.col("units").cast("double")
    fit = daily.groupBy("element").agg(
        F.count("*").alias("n_days"), F.regr_slope(y, x).alias("_s"), F.regr_intercept(y, x).alias("_i"))
    single = F.col("n_days") < 2
    return fit.select("element", "n_days",
                      F.when(single, None).otherwise(F.col("_s")).alias("slope"),
                      F.when(single, None).otherwise(F.col("_i")).alias("intercept"))


def abc_classes(window: DataFrame, level: str = "product_id", branch: str | None = None) -> DataFrame:
    """ABC classes by cumulative share of annual value (units times lowest cost)."""
    per = (for_branch(window, branch).groupBy(F.col(level).alias("element"))
           .agg(F.sum("quantity").cast("bigint").alias("total_sales"), F.min("cost").alias("min_cost"))
           .withColumn("annual_value", F.col("total_sales") * F.col("min_cost")))
    order = [F.col("annual_value").desc(), F.col("element").asc()]
    ranked = running_total(per, order, "annual_value", out="_cum", position="rank", total="_total")
    share = F.when(F.col("_total") == 0, None).otherwise(F.col("_cum") / F.col("_total"))
    ranked = ranked.withColumn("cumulative_share", share)
    cls = (F.when(F.col("cumulative_share").isNull(), None)
           .when(F.col("cumulative_share") <= ABC_LIMITS[0], ABC_CLASSES[0])
           .when(F.col("cumulative_share") <= ABC_LIMITS[1], ABC_CLASSES[1])
           .otherwise(ABC_CLASSES[2]))
    return ranked.select("element", "rank", "total_sales", "min_cost", "annual_value", "cumulative_share",
                         cls.alias("abc_class"))


def top_n_daily_pairs(window: DataFrame, level: str = "product_id", n: int = 5) -> DataFrame:
    """Best (n > 0) or worst (n < 0) distinct (element, daily units) pairs."""
    pairs = daily_units(window, level).select("element", "units").distinct()
    units = F.col("units").desc() if n > 0 else F.col("units").asc()
    top = global_top_k(pairs, [units, F.col("element").asc()], abs(n))
    return top.select("rank", "element", "units")


def top_n_elements(window: DataFrame, level: str = "product_id", elements: list[str] | None = None, n: int = 5) -> DataFrame:
    """Best (n > 0) or worst (n < 0) elements by monthly units and by total profit.

    Only the ``elements`` given take part, all without a list.  By units, each
    month of an element is a candidate of its own.
    """
    rows = window.select(F.col(level).alias("element"), "date", "quantity", ((F.col("price") - F.col("cost")) * F.col("quantity")).alias("_profit"))
    rows = rows.where(F.col("element").isNotNull())
    if elements is not None:
        rows = rows.where(F.col("element").isin(list(elements))) if elements else rows.where(F.lit(False))
    monthly = rows.groupBy("element", F.trunc("date", "month").alias("_m")).agg(F.sum("quantity").cast("double").alias("value"), F.sum("_profit").alias("_profit"))
    rankings = {"monthly_units": monthly.select("element", "value").distinct(),
                "total_profit": monthly.groupBy("element").agg(F.sum("_profit").alias("value"))}
    order = [F.col("value").desc() if n > 0 else F.col("value").asc(), F.col("element").asc()]
    tops = [global_top_k(found, order, abs(n)).select(F.lit(name).alias("criterion"), "rank", "element", "value") for name, found in rankings.items()]
    return tops[0].unionByName(tops[1])


def iqr_outliers(window: DataFrame, accuracy: int | None = None, products: DataFrame | None = None) -> DataFrame:
    """Per product: Tukey fences of quantity and the number of rows outside."""
    bounds = tukey_bounds(window, ["product_id"], accuracy=accuracy)
    counts = count_outside(window, ["product_id"], _per_product(bounds, products),
                           lambda q, lo, hi: (q >= lo) & (q <= hi))
    return bounds.join(counts, "product_id").select(
        "product_id", "n_rows", "q1", "q3", "lower", "upper", F.col("n_outside").alias("n_outliers"))


def state_totals(rows: DataFrame, branch_states: DataFrame, value: str, out: str) -> DataFrame:
    """Sum of ``value`` per listed state (rows of unlisted branches count nowhere);
    every distinct state appears, with 0 when it has no rows."""
    states = branch_states.select("branch", "state")
    per_state = (rows.join(sized_broadcast(states), "branch", "inner")
                 .groupBy("state").agg(F.sum(value).cast("bigint").alias("_v")))
    listed = states.select("state").distinct()
    return (listed.join(per_state, "state", "left")
            .select("state", F.coalesce("_v", F.lit(0)).cast("bigint").alias(out)))


def state_sales_totals(window: DataFrame, branch_states: DataFrame) -> DataFrame:
    return state_totals(window.drop("state"), branch_states, "quantity", "units")


def element_summary(window: DataFrame, level: str = "product_id", branch: str | None = None) -> DataFrame:
    return (for_branch(window, branch).groupBy(F.col(level).alias("element"))
            .agg(F.sum("quantity").cast("bigint").alias("units"), F.min("cost").alias("min_cost")))


def sales_kpis(mart: DataFrame, start, branch: str | None = None, by: list[str] = ()) -> DataFrame:
    """Units, total cost and profit of [s, s+30] against [s-30, s] in one
    pass; ``by`` groups the KPIs (for instance per branch)."""
    s = as_date(start)
    lo, hi = s - dt.timedelta(days=KPI_PERIOD_DAYS), s + dt.timedelta(days=KPI_PERIOD_DAYS)
    rows = for_branch(mart.where(F.col("date").between(lo, hi)), branch)
    by = list(by)
    cur = F.col("date").between(s, hi)
    prev = F.col("date").between(lo, s)
    income = F.col("price") * F.col("quantity")

    def per(flag, tag):
        return [
            F.count_if(flag).alias(f"n_{tag}"),
            F.sum(F.when(flag, F.col("quantity"))).cast("double").alias(f"units_{tag}"),
            F.sum(F.when(flag, F.col("cost"))).alias(f"cost_{tag}"),
            F.sum(F.when(flag, income)).alias(f"income_{tag}"),
        ]

    totals = rows.groupBy(*by).agg(*per(cur, "c"), *per(prev, "p"))

    def value(metric, tag):
        present = F.col(f"n_{tag}") > 0
        if metric == "units":
            v = F.col(f"units_{tag}")
        elif metric == "total_cost":
            v = F.round(F.col(f"cost_{tag}"), 2)
        else:
            v = F.round(F.col(f"income_{tag}") - F.col(f"cost_{tag}"), 2)
        return F.when(present, v)

    metrics = F.array(*[
        F.struct(F.lit(m).alias("metric"), value(m, "c").alias("current"), value(m, "p").alias("previous"))
        for m in ("units", "total_cost", "profit")
    ])
    rows3 = totals.select(*by, F.explode(metrics).alias("m")).select(*by, "m.*")
    return rows3.withColumn("growth", growth_rate(F.col("current"), F.col("previous")))


def top_element(mart: DataFrame, start, end) -> DataFrame:
    """Best product and category per branch in [start, end]; a branch
    without rows in the window falls back to its whole history.

    One pass: units in the window and over all history are summed side by
    side per (branch, level, element), then each branch keeps the best of
    the window, else of the history (ties: smallest element).
    """
    start, end = as_date(start), as_date(end)
    in_window = F.col("date").between(start, end)
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.col(level).alias("element"))
                       for level in ("product_id", "category")])
    # Categories follow from the sums per product, so no row is counted twice.
    per = (mart.where(F.col("branch").isNotNull()).groupBy("branch", "product_id", "category")
           .agg(F.sum(F.when(in_window, F.col("quantity"))).alias("uw"), F.sum("quantity").alias("ua"))
           .select("branch", "uw", "ua", F.explode(levels).alias("l")).groupBy("branch", "l.level", "l.element")
           .agg(F.sum("uw").cast("bigint").alias("uw"), F.sum("ua").cast("bigint").alias("ua")))
    best = per.groupBy("branch", "level").agg(
        F.min(F.when(F.col("uw").isNotNull(), F.struct((-F.col("uw")).alias("neg"), "element",
                                                       F.col("uw").alias("units")))).alias("w"),
        F.min(F.struct((-F.col("ua")).alias("neg"), "element", F.col("ua").alias("units"))).alias("a"))
    pick = F.coalesce("w", "a")
    return best.select("branch", "level", pick["element"].alias("element"), pick["units"].alias("units"))


def most_frequent_branch(mart: DataFrame) -> DataFrame:
    """Per product: the branch with most distinct sale dates (ties: smallest)."""
    days = (mart.where(F.col("branch").isNotNull()).groupBy("product_id", "branch")
            .agg(F.countDistinct("date").alias("n_days")))
    best = days.groupBy("product_id").agg(
        F.min(F.struct((-F.col("n_days")).alias("neg"), "branch", "n_days")).alias("b"))
    return best.select("product_id", "b.branch", "b.n_days")


TOP_CLIENTS = 5


def element_card(window: DataFrame) -> DataFrame:
    """Per product: highest cost, price range, category and top clients."""
    card = window.groupBy("product_id").agg(
        F.round(F.max("cost"), 2).alias("cost_per_unit"),
        F.round(F.min("price"), 2).alias("min_price"),
        F.round(F.max("price"), 2).alias("max_price"),
        F.min("category").alias("category"),
    )
    day_units = window.groupBy("product_id", "date").agg(F.sum("quantity").cast("bigint").alias("day_units"))
    buyers = window.where(F.col("client_id").isNotNull()).select("product_id", "date", "client_id").distinct()
    pairs = buyers.join(day_units, ["product_id", "date"]).select("product_id", "client_id", "day_units").distinct()
    top = top_k_per_group(pairs, ["product_id"], [F.col("day_units").desc(), F.col("client_id").asc()],
                          TOP_CLIENTS, salt_col="client_id")
    joined = top.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "client_id"))).alias("_c"))
    names = joined.select("product_id", F.array_join(F.transform("_c", lambda c: c["client_id"]), ",")
                          .alias("top_clients"))
    return card.join(names, "product_id", "left").select(
        "product_id", "cost_per_unit", "min_price", "max_price", "category", "top_clients")


FILTER_KINDS = ("product_id", "category", "branch")


def filter_options(mart: DataFrame) -> DataFrame:
    """Distinct non-null (kind, value) of the picker columns, in one scan."""
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in FILTER_KINDS])
    return (mart.select(F.explode(kinds).alias("o")).select("o.*")
            .where(F.col("value").isNotNull()).distinct())


def quantity_histogram(window: DataFrame, branch: str | None = None, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of quantity in ``bins`` equal-width bins between min and max."""
    rows = for_branch(window, branch).select(F.col("quantity").cast("double").alias("q"))
    # per-value counts first (combined map-side): bins are then set on a small table
    values = rows.groupBy("q").agg(F.count("*").alias("n"))
    stats = values.agg(F.struct(F.min("q").alias("lo"), F.max("q").alias("hi")).alias("s")).scalar()
    lo, hi = stats["lo"], stats["hi"]
    width = (hi - lo) / F.lit(bins)
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("q") - lo) / width), F.lit(bins - 1))).cast("int")
    counts = values.groupBy(b.alias("bin")).agg(F.sum("n").alias("n"))
    grid = (rows.sparkSession.range(1)
            .select(F.explode(F.sequence(F.lit(0), F.when(width == 0, 0).otherwise(bins - 1))).alias("bin"))
            .where(lo.isNotNull()))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + F.col("bin") * width).alias("bin_start"),
                    (lo + F.col("bin") * width + width).alias("bin_end"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("count")))


# Product codes containing any of these are services or charges, not goods.
NON_PHYSICAL_MARKERS = ("CARGO", "SOF", "ESDMSF", "ESDKPK", "SERVICIO", "GARANTÍA")


def physical_products(rows: DataFrame) -> DataFrame:
    keep = F.lit(True)
    for marker in NON_PHYSICAL_MARKERS:
        keep = keep & ~F.col("product_id").contains(marker)
    return rows.where(keep)


def top_products_by_branch(mart: DataFrame, n: int = 10, best: bool = True) -> DataFrame:
    """Best (or worst) ``n`` physical products by units in each branch."""
    rows = physical_products(mart.where(F.col("branch").isNotNull()))
    per = rows.groupBy("branch", "product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    units = F.col("units").desc() if best else F.col("units").asc()
    top = top_k_per_group(per, ["branch"], [units, F.col("product_id").asc()], n, salt_col="product_id")
    return top.select("branch", "rank", "product_id", "units")


def period_units_by_element(window: DataFrame, level: str = "product_id", frequency: str = "weekly",
                            branch: str | None = None) -> DataFrame:
    """Units per element and week (Monday start) or calendar month, for the
    weekly and monthly views of the sales chart."""
    if frequency == "weekly":
        period = F.to_date(F.date_trunc("week", "date"))
    elif frequency == "monthly":
        period = F.trunc("date", "month")
    else:
        raise ValueError("frequency must be 'weekly' or 'monthly'")
    return (for_branch(window, branch).groupBy(F.col(level).alias("element"), period.alias("period_start"))
            .agg(F.sum("quantity").cast("bigint").alias("units")))


@dataclass(frozen=True)
class SalesFilter:
    """One composed predicate for the dashboard views: date range, element
    list (``None`` = all), branch, and whether outlier rows stay."""
    start: dt.date | None = None
    end: dt.date | None = None
    level: str = "product_id"
    elements: tuple[str, ...] | None = None
    branch: str | None = None
    include_outliers: bool = True

    def predicate(self) -> Column:
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (F.col("date") >= F.lit(as_date(self.start)))
        if self.end is not None:
            cond = cond & (F.col("date") <= F.lit(as_date(self.end)))
        if self.elements is not None:
            cond = cond & F.col(self.level).isin(list(self.elements))
        if not self.include_outliers:
            cond = cond & ~F.col("is_outlier")
        if self.branch is not None:
            cond = cond & (F.col("branch") == self.branch)
        return cond

    def apply(self, rows: DataFrame) -> DataFrame:
        return rows.where(self.predicate())


def best_branch(window: DataFrame) -> str | None:
    """The branch with most units, the smallest name of equal ones."""
    units = window.where(F.col("branch").isNotNull()).groupBy("branch").agg(F.sum("quantity").alias("_u"))
    best = units.orderBy(F.desc("_u"), "branch").first()
    return best and best["branch"]


def sales_panels(window: DataFrame, branch_states: DataFrame, branch: str | None, elements: list[str],
                 level: str = "product_id") -> DataFrame:
    """The data of all sales charts as rows of (panel, item, date, value).

    The daily charts show the chosen ``elements``, the histogram and the map the
    first of them; the priority classes cover every element of the branch.
    """
    there = for_branch(window, branch) if branch is not None else window.where(F.lit(False))
    no_date = F.lit(None).cast("date").alias("date")

    def daily(rows: DataFrame, panel: str) -> DataFrame:
        chosen = SalesFilter(level=level, elements=tuple(elements)).apply(rows)
        return daily_units(chosen, level).select(F.lit(panel).alias("panel"), F.col("element").alias("item"), "date",
                                                 F.col("units").cast("double").alias("value"))

    shares = abc_classes(there, level).select(F.lit("abc").alias("panel"), F.col("element").alias("item"), no_date,
                                              F.col("cumulative_share").alias("value"))
    if not elements:
        return shares
    first = F.col(level) == elements[0]
    bins = quantity_histogram(there.where(first)).select(F.lit("histogram").alias("panel"), F.col("bin").cast("string").alias("item"), no_date,
                                                         F.col("count").cast("double").alias("value"))
    states = state_sales_totals(window.where(first), branch_states).select(F.lit("state").alias("panel"), F.col("state").alias("item"), no_date,
                                                                           F.col("units").cast("double").alias("value"))
    return daily(there, "branch_daily").union(daily(window, "global_daily")).union(bins).union(states).union(shares)


def filter_period(rows: DataFrame, dates=None, **column_items) -> DataFrame:
    """Rows whose date is in ``dates`` (when given) and whose columns hold one
    of the listed items, e.g. ``filter_period(df, category=["Redes"])``."""
    for column in column_items:
        if column not in rows.columns:
            raise ValueError(f"no column {column!r} to filter on")
    if dates is not None:
        picked = rows.sparkSession.createDataFrame([(as_date(d),) for d in dates], "date date")
        rows = rows.join(F.broadcast(picked), "date", "left_semi")
    for column, items in column_items.items():
        rows = rows.where(F.col(column).isin(list(items)))
    return rows


def next_dataset_id(ids: DataFrame, column: str = "dataset_id") -> Column:
    """Scalar column: 1 + the largest trailing number of ``<name>_<n>`` ids, or 1."""
    n = F.element_at(F.split(F.col(column), "_"), -1).try_cast("int")
    return F.coalesce(ids.agg(F.max(n)).scalar() + 1, F.lit(1))


def interpolate_daily(daily: DataFrame, start, end, keys: list[str] = ("element",), value: str = "units") -> DataFrame:
    """Daily values on every day of [start, end] per key, missing days filled
    by linear interpolation between the nearest known days; days after the
    last known one keep its value, days before the first stay null.

    Windows run over one key's calendar (a row per day of the period).
    """
    start, end = as_date(start), as_date(end)
    keys = list(keys)
    known = daily.select(*keys, "date", F.col(value).cast("double").alias("_v"))
    grid = known.select(*keys).distinct().select(*keys, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    full = grid.join(known, [*keys, "date"], "left").withColumn(
        "_d", F.when(F.col("_v").isNotNull(), F.col("date")))
    before = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*keys).orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    pv, pd_ = F.last("_v", ignorenulls=True).over(before), F.last("_d", ignorenulls=True).over(before)
    nv, nd = F.first("_v", ignorenulls=True).over(after), F.first("_d", ignorenulls=True).over(after)
    filled = full.select(*keys, "date", "_v", pv.alias("_pv"), pd_.alias("_pd"), nv.alias("_nv"), nd.alias("_nd"))
    span = F.datediff("_nd", "_pd")
    line = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * F.datediff("date", "_pd") / span
    out = (F.when(F.col("_v").isNotNull(), F.col("_v"))
           .when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(), line)
           .when(F.col("_pv").isNotNull(), F.col("_pv")))
    return filled.select(*keys, "date", out.alias(value))
