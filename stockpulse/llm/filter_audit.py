"""What each filter of a chain removes, for every order of the chain.

A document leaves a chain at the first filter that it fails.  With the position of
each filter in an order, and infinity for each filter that a document passes, that
step is the smallest sum over the filters: a matrix product in which ``min`` and
``+`` take the place of ``+`` and ``*``.  Documents that fail the same filters leave
together, so it is enough to count them by the filters they fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import read_table

FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def removal_steps(masks: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Step (from 0) at which each order removes each mask; the number of filters if none does.

    ``masks`` has a row of booleans per kind of document, true where it fails a
    filter; ``orders`` a row of filter numbers per order.
    """
    position = np.argsort(orders, axis=1)  # the inverse permutation: where each filter stands
    passes = np.where(masks, 0, masks.shape[1])
    return np.minimum((position[:, None, :] + passes[None, :, :]).min(axis=2), masks.shape[1])


def step_weights(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """The orders of so many filters, and what a document counts for at each of their steps.

    The weights have a row per mask (filter i fails: bit i) and a column per
    order, step and figure: kept, removed, redundant, unique failure, and how
    often the step's filter removes it over all orders.
    """
    orders = np.array(list(permutations(range(filters))))
    masks = (np.arange(1 << filters)[:, None] >> np.arange(filters) & 1).astype(bool)
    gone = removal_steps(masks, orders).T[:, :, None]
    steps = np.arange(filters)
    fails = masks[:, orders]
    removed = gone == steps
    # How often each filter removes a mask, scattered to the steps at which the filter stands.
    by_filter = np.zeros((len(masks), filters), np.int64)
    mask, order, step = np.nonzero(removed)
    np.add.at(by_filter, (mask, orders[order, step]), 1)
    return orders, np.stack([gone > steps, removed, fails & (gone < steps), fails & (masks.sum(axis=1) == 1)[:, None, None], by_filter[:, orders]],
                            axis=3).astype(np.int64)


def chain_report(masks: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of ``filters`` (a letter each) and step, with the figures of that step.

    ``masks`` has one row per ``part`` and ``mask``: how many ``documents``, and of
    these how many ``good`` and ``toxic`` ones, fail exactly the filters of the mask.
    """
    counted = ["documents", "good", "toxic"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, weights = step_weights(len(filters))
        names = pa.array(["".join(filters[i] for i in order) for order in orders])
        steps = np.arange(len(orders) * len(filters))
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.zeros((len(counted), len(weights)), np.int64)
                for mask in row["masks"]:
                    counts[:, mask["mask"]] = [mask[name] for name in counted]
                every, good, toxic = np.tensordot(counts, weights, 1).reshape(len(counted), len(steps), -1)
                figures = [*every.T[:4], good[:, 1], toxic[:, 1], every[:, 4]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(steps), pa.string()), names.take(pa.array(steps // len(filters))),
                     pa.array(steps % len(filters) + 1, pa.int32()), *[pa.array(np.ascontiguousarray(x)) for x in figures]],
                    names=["part", "filter_order", "step", *FIGURES])

    # No more rows per part than there are masks.
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", *counted)).alias("masks"))
    kinds = ", ".join(f"{name} long" for name in FIGURES)
    return parts.mapInArrow(report, f"part string, filter_order string, step int, {kinds}")


def audit(docs: DataFrame, filters: dict[str, Column], labels: DataFrame, copies: str = "", part: str = "source",
          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Audit a chain of ``filters``: a letter each, with the condition under which a document fails.

    ``copies``, if given, is the letter of one more filter: a document fails it if a
    smaller id has exactly the same text, in any part, removed or not.  Rows that repeat
    an id and its text count as copies but for one; a null id is larger than others.

    ``labels`` (doc_id, quality, toxic; 0, 1 or null) tells which removals are losses.
    Returns, for each value of ``part`` (null: an empty string), each order of the letters
    and each step: documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing
    its filter, but removed earlier), ``unique_fails`` (failing its filter only),
    ``good_lost`` and ``toxic_lost`` (removed here, with that label), and ``shapley``
    (what its filter removes, summed over all orders).  A null condition is no failure.
    """
    letters = "".join(filters) + copies
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    value = F.col(text).cast("string")
    marked = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                         # Two independent hashes stand for the text from here on.
                         F.xxhash64(F.coalesce(value, F.lit(""))).alias("h1"), F.xxhash64(F.lit(1), F.coalesce(value, F.lit(""))).alias("h2"))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = marked.join(known, "id", "left").withColumn("good", F.coalesce(F.col("quality") == 1, F.lit(False))).withColumn(
        "bad", F.coalesce(F.col("toxic") == 1, F.lit(False)))
    kinds = ["part", "mask", "good", "bad"]
    counts = marked.groupBy(*kinds).agg(F.count("*").alias("n"))
    if copies:
        # All documents but the first of each text are copies: combined before the shuffle, whatever the number of copies.
        first = marked.groupBy("h1", "h2").agg(F.min(F.struct(F.col("id").isNull(), "id", *kinds)).alias("first"))
        first = first.groupBy(*[F.col(f"first.{kind}").alias(kind) for kind in kinds]).agg(F.count("*").alias("n"))
        copied = F.lit(1 << len(filters))
        counts = (first.union(counts.withColumn("mask", F.col("mask") + copied))
                  .union(first.withColumn("mask", F.col("mask") + copied).withColumn("n", -F.col("n"))))
    masks = counts.groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("toxic"))
    return chain_report(masks, letters)


def text_filters(text: str = "text") -> dict[str, Column]:
    """Four plain filters; each is true where a text fails.

    A: under 50 words.  B: under 65 % of the words are distinct.  C: over 5 % of
    the characters are capitals (A-Z).  D: it has one of ``#$%&*|``.  Words stand
    between ASCII blanks.  A null text is an empty one.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.array_remove(F.split(value, "[\\x09-\\x0D ]+"), "")
    capitals = F.length(F.regexp_replace(value, "[^A-Z]+", ""))
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals.cast("long") > 5 * F.length(value).cast("long"), "D": value.rlike("[#$%&*|]")}


def filter_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How four text filters and the removal of exact copies act together on ``documents``, in every order."""
    return audit(read_table(spark, data_dir, "documents"), text_filters(), read_table(spark, data_dir, "labels"), copies="E")
