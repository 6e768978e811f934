"""Star joins of the clean facts with their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.dimensions import product_categories
from stockpulse.operators.joins import sized_broadcast
from stockpulse.schemas import INVENTORY_MART_COLUMNS, SALES_MART_COLUMNS


def sales_mart(sales: DataFrame, storages: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Clean sales with branch_id, branch (null for unknown storages) and category."""
    stores = sized_broadcast(storages.select(
        F.col("storage_id").alias("sale_storage_id"), "branch_id", "branch"))
    # one row per catalog product, so the catalog bounds its size
    cats = sized_broadcast(product_categories(products, categories), bound_by=products)
    return (sales.join(stores, "sale_storage_id", "left").join(cats, "product_id", "left")
            .select(*SALES_MART_COLUMNS))


def inventory_mart(inventory: DataFrame, storages: DataFrame, products: DataFrame,
                   categories: DataFrame) -> DataFrame:
    """Inventory rows of catalog storages and products, with branch and category."""
    stores = sized_broadcast(storages.select("storage_id", "branch"))
    # one row per catalog product, so the catalog bounds its size
    cats = sized_broadcast(product_categories(products, categories), bound_by=products)
    return (inventory.join(stores, "storage_id", "inner").join(cats, "product_id", "inner")
            .select(*INVENTORY_MART_COLUMNS))
