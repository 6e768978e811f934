"""Stock documents -> keyed inventory rows, plus capture, purge and densify.

A stock-history document holds a map storage -> units for one product and
capture day.  Unfolding it gives (product_id, date, storage_id, stock) rows;
when several documents give the same key the one with the greatest ``_id``
wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.dates import as_date, capture_time, day_range
from stockpulse.operators.dimensions import with_state
from stockpulse.operators.joins import sized_broadcast
from stockpulse.schemas import INVENTORY_COLUMNS, INVENTORY_KEY


def with_capture_date(history: DataFrame) -> DataFrame:
    return history.withColumn("date", F.to_date(capture_time("fechaRegistro")))


def capture_prefix_range(date_from: dt.date, date_to: dt.date) -> F.Column:
    """Text bounds implied by the date range (every layout starts YYYY-MM-DD)."""
    upper = (date_to + dt.timedelta(days=1)).isoformat()
    return (F.col("fechaRegistro") >= F.lit(date_from.isoformat())) & (F.col("fechaRegistro") < F.lit(upper))


def unfold(documents: DataFrame, storages: DataFrame) -> DataFrame:
    """One row per map entry of a catalog storage with a non-null stock,
    before the one-row-per-key rule; keeps ``_id``."""
    entries = documents.select(
        "_id", F.col("productoReferencia.codigo").alias("product_id"), "date",
        F.explode("almacenes").alias("storage_id", "stock"))
    catalog = sized_broadcast(storages.select("storage_id").distinct())
    return entries.where(F.col("stock").isNotNull()).join(catalog, "storage_id", "left_semi")


def latest_document_per_key(entries: DataFrame) -> DataFrame:
    """Per inventory key, the stock of the document with the greatest ``_id``
    (grouped max over a struct: combined map-side, no per-key sort)."""
    best = entries.groupBy(*INVENTORY_KEY).agg(F.max(F.struct("_id", "stock")).alias("_b"))
    return best.select("product_id", "date", F.col("_b.stock").alias("stock"), "storage_id")


def inventory_rows(history: DataFrame, storages: DataFrame, date_from, date_to) -> DataFrame:
    """Inventory rows of documents captured in [date_from, date_to]."""
    date_from, date_to = as_date(date_from), as_date(date_to)
    # The prefix range equals the date range for readable texts.
    docs = with_capture_date(history.where(capture_prefix_range(date_from, date_to))).where(F.col("date").isNotNull())
    return latest_document_per_key(unfold(docs, storages)).select(*INVENTORY_COLUMNS)


def all_inventory_rows(history: DataFrame, storages: DataFrame) -> DataFrame:
    """Inventory rows of every readable document, whatever its date."""
    docs = with_capture_date(history).where(F.col("date").isNotNull())
    return latest_document_per_key(unfold(docs, storages)).select(*INVENTORY_COLUMNS)


def document_id(as_of: dt.date, source_id: F.Column) -> F.Column:
    """24-hex id of the capture of ``source_id`` on ``as_of``: unique per
    (day, source document) and stable across reruns of the same day."""
    return F.substring(F.sha2(F.concat_ws("|", F.lit(as_of.isoformat()), source_id), 256), 1, 24)


def capture_documents(snapshot: DataFrame, as_of) -> DataFrame:
    """Stock-history documents of ``as_of`` from the current snapshot: positive
    entries only, a repeated storage keeps its later value."""
    as_of = as_date(as_of)
    has_stock = F.exists("almacenes", lambda e: e["existencia"] > 0)
    positive = F.filter("almacenes", lambda e: e["existencia"] > 0)
    stock_map = F.map_from_entries(F.transform(positive, lambda e: F.struct(e["almacen"], e["existencia"])))
    return snapshot.where(has_stock).select(
        document_id(as_of, F.col("_id")).alias("_id"),
        F.lit(as_of.isoformat()).alias("fechaRegistro"),
        F.struct(F.col("_id").alias("existenciaId"), F.col("codigo").alias("codigo")).alias("productoReferencia"),
        "activo",
        stock_map.cast("map<string,bigint>").alias("almacenes"),
    )


def already_captured(history: DataFrame, as_of) -> bool:
    """Whether the history holds a document captured on ``as_of``."""
    as_of = as_date(as_of)
    day = with_capture_date(history.where(capture_prefix_range(as_of, as_of)))
    return not day.where(F.col("date") == F.lit(as_of)).isEmpty()


def capture(snapshot: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """New documents for ``as_of``, or none when the day is already captured."""
    docs = capture_documents(snapshot, as_of)
    return docs.limit(0) if already_captured(history, as_of) else docs


def purge(history: DataFrame, snapshot: DataFrame, cut) -> DataFrame:
    """History without the documents of flagged source references.

    Flagged: references (both fields) of documents captured on or after
    ``cut`` whose ``existenciaId`` names no snapshot document.
    """
    cut = as_date(cut)
    ids = snapshot.select(F.col("_id").alias("existenciaId")).distinct()
    dated = with_capture_date(history)
    suspects = dated.where(F.col("productoReferencia.existenciaId").isNotNull() & (F.col("date") >= F.lit(cut)))
    flagged = (suspects.select(F.col("productoReferencia.existenciaId").alias("existenciaId"),
                               F.col("productoReferencia.codigo").alias("codigo"))
               .join(ids, "existenciaId", "left_anti").distinct())
    ref_id, ref_code = F.col("productoReferencia.existenciaId"), F.col("productoReferencia.codigo")
    keyed = history.withColumn("_e", ref_id).withColumn("_c", ref_code)
    cond = keyed["_e"].eqNullSafe(flagged["existenciaId"]) & keyed["_c"].eqNullSafe(flagged["codigo"])
    return keyed.join(flagged, cond, "left_anti").drop("_e", "_c")


def densify(rows: DataFrame, storages: DataFrame, start, end) -> DataFrame:
    """Zero-filled grid: products with rows in [start, end] x catalog storages x days."""
    start, end = as_date(start), as_date(end)
    in_window = rows.where(F.col("date").between(start, end))
    storage_ids = storages.agg(F.array_sort(F.collect_set("storage_id"))).scalar()
    grid = (in_window.select("product_id").distinct()
            .withColumn("storage_id", F.explode(storage_ids))
            .withColumn("date", F.explode(day_range(start, end))))
    return (grid.join(in_window, INVENTORY_KEY, "left")
            .select("product_id", "date", F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"), "storage_id"))


# --- stock metrics over an inventory window --------------------------------

# Pick lists longer than this are joined as a table instead of an IN list.
MAX_INLINE_ELEMENTS = 1000

def inventory_window(mart: DataFrame, branch_states: DataFrame, start, end, branch: str | None = None,
                     elements: list[str] | None = None) -> DataFrame:
    rows = mart.where(F.col("date").between(as_date(start), as_date(end)))
    if branch is not None:
        rows = rows.where(F.col("branch") == branch)
    if elements is not None:
        if not elements:
            rows = rows.limit(0)
        elif len(elements) <= MAX_INLINE_ELEMENTS:
            rows = rows.where(F.col("product_id").isin(elements) | F.col("category").isin(elements))
        else:
            # a long pick list travels as a small table joined by semi joins, not as a literal list
            picked = rows.sparkSession.createDataFrame([(e,) for e in elements], "_e string")
            by_product = rows.join(F.broadcast(picked), rows["product_id"] == picked["_e"], "left_semi")
            by_category = rows.join(F.broadcast(picked), rows["category"] == picked["_e"], "left_semi")
            rows = by_product.unionByName(by_category.join(F.broadcast(picked), by_category["product_id"] == picked["_e"],
                                                           "left_anti"))
    return with_state(rows, branch_states)


def daily_stock_by_element(window: DataFrame, level: str = "product_id") -> DataFrame:
    return window.groupBy(F.col(level).alias("element"), "date").agg(F.sum("stock").cast("bigint").alias("stock"))


def branch_daily_stock(window: DataFrame) -> DataFrame:
    return window.groupBy("branch", "date").agg(F.sum("stock").cast("bigint").alias("daily_stock"))


def supplied_stock(window: DataFrame) -> DataFrame:
    """Per (branch, date): stock, change from the previous date with rows,
    and units supplied (positive change).  Windows run over one branch's
    daily totals, a row per day."""
    daily = branch_daily_stock(window)
    prev = F.lag("daily_stock").over(Window.partitionBy("branch").orderBy("date"))
    change = F.coalesce(F.col("daily_stock") - prev, F.lit(0)).cast("bigint")
    return daily.select("branch", "date", "daily_stock", change.alias("change"),
                        F.greatest(change, F.lit(0)).cast("bigint").alias("supplied"))


def inventory_kpis(window: DataFrame) -> DataFrame:
    per_day = supplied_stock(window)
    return per_day.groupBy("branch").agg(
        F.max("date").alias("latest_date"),
        F.max_by("daily_stock", "date").cast("bigint").alias("stock_latest"),
        F.sum("supplied").cast("bigint").alias("supplied"),
    )


def state_stock_totals(window: DataFrame, branch_states: DataFrame, end) -> DataFrame:
    from stockpulse.operators.dashboard import state_totals
    last_day = window.where(F.col("date") == F.lit(as_date(end))).drop("state")
    return state_totals(last_day, branch_states, "stock", "stock")


def inventory_turnover(sales_rows: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """Per (branch, product): units sold, mean daily stock and their ratio.

    Both sides are reduced to one row per pair (and day, for stock) and
    combined by a union and one grouping instead of a full outer join.
    """
    sold = (sales_rows.groupBy("branch", "product_id").agg(F.sum("quantity").cast("bigint").alias("sold"))
            .select("branch", "product_id", "sold", F.lit(None).cast("double").alias("day_stock")))
    daily = (stock_rows.groupBy("branch", "product_id", "date").agg(F.sum("stock").cast("double").alias("day_stock"))
             .select("branch", "product_id", F.lit(None).cast("bigint").alias("sold"), "day_stock"))
    both = sold.unionByName(daily).groupBy("branch", "product_id").agg(
        F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("sold"), F.avg("day_stock").alias("avg_stock"))
    turnover = F.when(F.col("avg_stock").isNull() | (F.col("avg_stock") == 0), None) \
        .otherwise(F.col("sold") / F.col("avg_stock"))
    return both.withColumn("turnover", turnover)
