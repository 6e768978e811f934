"""Ordered positions without single-task bottlenecks: top-k per group and
running totals over a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import shared_dir

# Buckets a hot group is split into before its top-k is merged.
TOPK_SALT_BUCKETS = 32


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    salt_col: str | None = None, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be total),
    numbered 1..k in ``rank_name``.

    When ``salt_col`` is given the group is first split by a hash of that
    column, each piece keeps its own top ``k``, and only those survivors meet
    in the group's final ranking: one hot group never sorts all its rows in
    one task.
    """
    if salt_col is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(TOPK_SALT_BUCKETS))
        df = df.withColumn("_salt", salt)
        pre = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = df.withColumn("_pre", F.row_number().over(pre)).where(F.col("_pre") <= k).drop("_pre", "_salt")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def global_top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total ``order``: each task keeps its own top
    ``k`` and only those are merged; the rank is numbered on the k survivors."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def running_total(df: DataFrame, order: list[Column], value: str, out: str = "running",
                  position: str | None = None, total: str | None = None) -> DataFrame:
    """Running sum of ``value`` (and optionally a 1-based position and the
    ``total`` of all rows) along a total ``order`` without pulling every row into one task.

    Rows are range-partitioned by the order; each partition sums itself; the
    per-partition totals (one row per partition) give each partition its
    offset; a window within the partition finishes the job.  The partitioned
    rows are checkpointed: its boundaries are sampled, so totals and rows must
    come from one and the same partitioning.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_psum"), F.count("*").alias("_pcnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_psum").over(before), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_pcnt").over(before), F.lit(0)).alias("_offn"),
        *([F.sum("_psum").over(Window.partitionBy()).alias(total)] if total else []),
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value).over(inside))
    if position:
        local = local.withColumn("_localn", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    joined = local.join(F.broadcast(offsets), "_part")
    joined = joined.withColumn(out, F.col("_off") + F.col("_local"))
    if position:
        joined = joined.withColumn(position, (F.col("_offn") + F.col("_localn")).cast("int"))
    return joined.drop("_part", "_off", "_offn", "_local", "_localn")
