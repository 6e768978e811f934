"""Catalog loads: categories, products, clients, storages, branch lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.joins import MAX_BROADCAST_ROWS, sized_broadcast

UNKNOWN_CATEGORY_ID = 99999
UNKNOWN_CATEGORY = "desconocido"
UNKNOWN_STATE = "UNKNOWN"


def category_dimension(categories: DataFrame) -> DataFrame:
    """Catalog rows plus the catch-all (99999, 0, 'desconocido') unless present."""
    spark = categories.sparkSession
    unknown = spark.createDataFrame(
        [(UNKNOWN_CATEGORY_ID, 0, UNKNOWN_CATEGORY)], "category_id bigint, parent_id bigint, category string")
    missing = unknown.join(categories.select("category_id"), "category_id", "left_anti")
    return categories.select("category_id", "parent_id", "category").unionByName(missing)


def product_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with a category id that names a category, else 99999."""
    known = sized_broadcast(categories.select(F.col("category_id").alias("_cid")).distinct(), bound_by=categories)
    joined = products.join(known, products["category_id"] == known["_cid"], "left")
    return joined.select(
        "product_id",
        F.coalesce(F.col("_cid"), F.lit(UNKNOWN_CATEGORY_ID).cast("bigint")).alias("category_id"),
        "description", "cost", "buy_coin", "sell_coin",
    )


def client_dimension(clients: DataFrame) -> DataFrame:
    return clients.select("client_id", "city")


def with_state(df: DataFrame, branch_states: DataFrame, branch_col: str = "branch") -> DataFrame:
    """Adds ``state`` of the branch (exact text match), else 'UNKNOWN'."""
    states = branch_states.select(F.col("branch").alias("_b"), F.col("state").alias("_state"))
    joined = df.join(sized_broadcast(states), df[branch_col] == states["_b"], "left")
    return joined.withColumn("state", F.coalesce("_state", F.lit(UNKNOWN_STATE))).drop("_b", "_state")


def storage_dimension(storages: DataFrame, branch_states: DataFrame) -> DataFrame:
    return with_state(storages.select("storage_id", "branch_id", "branch"), branch_states)


def storages_by_branch(storages: DataFrame) -> DataFrame:
    """Each branch with the sorted, distinct ids of its storages."""
    return storages.groupBy("branch").agg(F.array_sort(F.collect_set("storage_id")).alias("storage_ids"))


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """product_id -> category name through the product and category dimensions."""
    dims = product_dimension(products, categories)
    # the catalog plus at most the one catch-all row
    cats = sized_broadcast(category_dimension(categories).select("category_id", "category"),
                           max_rows=MAX_BROADCAST_ROWS - 1, bound_by=categories)
    return dims.join(cats, "category_id", "left").select("product_id", "category")
