"""Stock and sales side by side: what to restock, where a product ran out,
which departments sell and which products changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.dates import as_date
from stockpulse.operators.dimensions import category_dimension, product_dimension
from stockpulse.operators.inventory import capture_prefix_range, with_capture_date
from stockpulse.operators.series import SERIES
from stockpulse.session import shared_dir


def capture_dates(history: DataFrame, date_from, date_to) -> DataFrame:
    """Distinct (product_id, date) of the stock documents captured in a range, with or without stock."""
    docs = with_capture_date(history.where(capture_prefix_range(as_date(date_from), as_date(date_to))))
    return docs.where(F.col("date").isNotNull()).select(F.col("productoReferencia.codigo").alias("product_id"), "date").distinct()


def replenishment_plan(sales: DataFrame, stock: DataFrame, captures: DataFrame, as_of, window: int = 30) -> DataFrame:
    """Per (branch, product): stock of the product's latest capture against the
    units sold in the last ``window`` days, the days it will last and the units
    missing to sell the same again."""
    as_of = as_date(as_of)
    sold = (sales.where(F.col("branch").isNotNull() & F.col("date").between(as_of - dt.timedelta(days=window - 1), as_of))
            .groupBy(*SERIES).agg(F.sum("quantity").cast("bigint").alias("sold")))
    latest = captures.where(F.col("date") <= F.lit(as_of)).groupBy("product_id").agg(F.max("date").alias("stock_date"))
    there = (stock.where(F.col("branch").isNotNull()).groupBy(*SERIES, "date").agg(F.sum("stock").alias("stock"))
             .join(latest.withColumnRenamed("stock_date", "date"), ["product_id", "date"], "left_semi").drop("date"))
    both = (sold.withColumn("stock", F.lit(None).cast("bigint")).unionByName(there.withColumn("sold", F.lit(None).cast("bigint")))
            .groupBy(*SERIES).agg(F.coalesce(F.sum("sold"), F.lit(0)).alias("sold"), F.coalesce(F.sum("stock"), F.lit(0)).alias("_stock")))
    known = both.where("sold > 0 or _stock > 0").join(latest, "product_id", "left").withColumn(
        "stock", F.when(F.col("stock_date").isNotNull(), F.col("_stock")))
    cover = F.when(F.col("sold") != 0, F.col("stock") * window / F.col("sold"))
    missing = F.when(F.col("stock").isNotNull(), F.greatest(F.col("sold") - F.col("stock"), F.lit(0).cast("bigint")))
    return known.select(*SERIES, "stock_date", "stock", "sold", cover.alias("cover_days"), missing.alias("shortfall"))


def stockout_periods(stock: DataFrame, captures: DataFrame) -> DataFrame:
    """Runs of captures at which a branch had nothing left of a product it had before.

    ``captures`` holds each product's capture dates, those of ``stock`` among them.
    They are numbered per product, so a run is the gap between the numbers of
    two dates with stock: no branch is given a row for each date it had none.
    """
    by_date = Window.partitionBy("product_id").orderBy("date")
    whole = Window.partitionBy("product_id")
    numbered = captures.select("product_id", "date", F.row_number().over(by_date).alias("_n"), F.lag("date").over(by_date).alias("_before"),
                               F.lead("date").over(by_date).alias("first_date"), F.max("date").over(whole).alias("_end"),
                               F.count("*").over(whole).alias("_all"))
    there = stock.groupBy(*SERIES, "date").agg(F.sum("stock").cast("bigint").alias("stock_before")).where("stock_before > 0")
    order = Window.partitionBy(*SERIES).orderBy("date")
    gaps = there.join(numbered, ["product_id", "date"]).withColumns({
        "restocked_on": F.lead("date").over(order), "_until": F.lead("_before").over(order), "_next": F.lead("_n").over(order)})
    missed = F.coalesce(F.col("_next"), F.col("_all") + 1) - F.col("_n") - 1
    return gaps.withColumn("captures", missed.cast("bigint")).where("captures > 0").select(
        *SERIES, "first_date", F.coalesce("_until", "_end").alias("last_date"), "captures", "stock_before", "restocked_on")


def category_tree_sales(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Units of every category alone and with all categories under it.

    The pairs of a category and what it lies under are completed by joining
    them with themselves, which doubles the levels covered each time, until no
    pair is new; circles of parents end too.
    """
    units = (sales.groupBy("product_id").agg(F.sum("quantity").alias("_u"))
             .join(product_dimension(products, categories).select("product_id", "category_id").distinct(), "product_id")
             .groupBy("category_id").agg(F.sum("_u").cast("bigint").alias("own_units")))
    rows = category_dimension(categories)
    shared_dir(sales.sparkSession)
    ids = rows.select("category_id").distinct()
    under = (rows.select("category_id", "parent_id").where("category_id != parent_id").distinct()
             .join(ids.toDF("parent_id"), "parent_id", "left_semi").select("category_id", "parent_id").checkpoint())
    before, now = -1, under.count()
    while now != before:
        further = under.toDF("category_id", "_via").join(under.toDF("_via", "parent_id"), "_via").select("category_id", "parent_id")
        under = under.union(further).where("category_id != parent_id").distinct().checkpoint()
        before, now = now, under.count()
    below = (under.join(units, "category_id").groupBy(F.col("parent_id").alias("category_id"))
             .agg(F.sum("own_units").alias("_below")))
    own = F.coalesce("own_units", F.lit(0)).cast("bigint")
    return rows.join(units, "category_id", "left").join(below, "category_id", "left").select(
        "category_id", "parent_id", "category", own.alias("own_units"),
        (own + F.coalesce("_below", F.lit(0))).cast("bigint").alias("total_units"))


def quantity_drift(sales: DataFrame, as_of, recent: int = 30, base: int = 365) -> DataFrame:
    """Per product, how far its line quantities of the last ``recent`` days depart
    from the ``base`` days before: the largest gap between the two cumulative
    distributions.  Rows are counted per quantity first, so a product's window
    holds its distinct quantities only."""
    split = as_date(as_of) - dt.timedelta(days=recent)
    rows = sales.where(F.col("date").between(split - dt.timedelta(days=base - 1), as_date(as_of)))
    new = F.col("date") > F.lit(split)
    counts = rows.groupBy("product_id", "quantity").agg(F.count_if(new).alias("_r"), F.count_if(~new).alias("_b"))
    whole = Window.partitionBy("product_id")
    upto = whole.orderBy("quantity").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumns({"recent_rows": F.sum("_r").over(whole), "base_rows": F.sum("_b").over(whole),
                                 "_rc": F.sum("_r").over(upto), "_bc": F.sum("_b").over(upto)})
    gap = F.abs(F.col("_rc") / F.col("recent_rows") - F.col("_bc") / F.col("base_rows"))
    return counts.where("recent_rows > 0 and base_rows > 0").groupBy("product_id", "recent_rows", "base_rows").agg(
        (F.sum(F.col("quantity") * F.col("_r")) / F.col("recent_rows")).alias("recent_mean"),
        (F.sum(F.col("quantity") * F.col("_b")) / F.col("base_rows")).alias("base_mean"), F.max(gap).alias("drift"))


def stock_transfers(plan: DataFrame) -> DataFrame:
    """Which branch with spare stock sends how many units to a branch that runs short.

    Per product, spare units and missing units are laid side by side, the largest
    first.  Every place where one branch's units end closes a transfer, so the
    windows hold two rows for each branch at most.
    """
    known = plan.where("stock is not null")
    sides = known.select("product_id", "branch", F.explode(F.array(
        F.struct(F.lit("from").alias("side"), (F.col("stock") - F.col("sold")).alias("units")),
        F.struct(F.lit("to").alias("side"), F.col("shortfall").alias("units")))).alias("s")).select("product_id", "branch", "s.*").where("units > 0")
    line = Window.partitionBy("product_id", "side").orderBy(F.desc("units"), "branch")
    ends = sides.withColumn("end", F.sum("units").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    order = Window.partitionBy("product_id").orderBy("end", "side")
    after = order.rowsBetween(0, Window.unboundedFollowing)

    def branch_of(side: str) -> F.Column:
        return F.first(F.when(F.col("side") == side, F.col("branch")), ignorenulls=True).over(after)

    moved = ends.select("product_id", branch_of("from").alias("from_branch"), branch_of("to").alias("to_branch"),
                        (F.col("end") - F.coalesce(F.lag("end").over(order), F.lit(0))).cast("bigint").alias("units"))
    return moved.where("units > 0 and from_branch is not null and to_branch is not null")


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products on the same invoices, with how much more often than by chance (``lift``).

    Each invoice holds a set of catalog products; its pairs are counted before
    they are shuffled.
    """
    baskets = sales.groupBy("folio").agg(F.array_sort(F.collect_set("product_id")).alias("_p"))
    single = sales.groupBy("product_id").agg(F.count_distinct("folio").alias("n"))
    rest = F.slice("_p", F.col("_at") + 2, F.greatest(F.size("_p") - F.col("_at") - 1, F.lit(0)))
    pairs = (baskets.where(F.size("_p") > 1).select("_p", F.posexplode("_p").alias("_at", "product_a"))
             .select("product_a", F.explode(rest).alias("product_b")).groupBy("product_a", "product_b").agg(F.count("*").alias("invoices")))
    total = sales.agg(F.count_distinct("folio").alias("_n")).scalar()
    return (pairs.join(single.toDF("product_a", "invoices_a"), "product_a").join(single.toDF("product_b", "invoices_b"), "product_b")
            .select("product_a", "product_b", "invoices", "invoices_a", "invoices_b",
                    (F.col("invoices").cast("double") * total / (F.col("invoices_a").cast("double") * F.col("invoices_b"))).alias("lift")))
