"""Exact search for the vectors with the highest inner product, with two cover trees."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.common import read_table

# Vectors and queries that one task compares, and those below a leaf of a tree.
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
LEAF = 128


@dataclass
class Node:
    """Vectors ``rows`` within ``radius`` of ``center``; leaves have no children."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, center: int | None = None) -> Node:
    """A tree whose nodes cover their vectors with balls that halve from level to level.

    Each level takes the vector farthest from all centres so far as the next
    centre, until every vector is within half the parent's radius of one.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    middle = vectors[rows[0] if center is None else center]
    away = np.linalg.norm(vectors[rows] - middle, axis=1)
    node = Node(rows, middle, float(away.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, owner, centers = away, np.zeros(len(rows), int), [0]
    while nearest.max() > node.radius / 2 and len(centers) < len(rows) // (LEAF // 4):
        centers.append(int(nearest.argmax()))
        here = np.linalg.norm(vectors[rows] - vectors[rows[centers[-1]]], axis=1)
        owner[here < nearest] = len(centers) - 1
        nearest = np.minimum(nearest, here)
    parts = [(np.flatnonzero(owner == i), c) for i, c in enumerate(centers)]
    parts = [(part, c) for part, c in parts if len(part)]
    if len(parts) > 1:
        node.children = [cover_tree(vectors, rows[part], int(rows[c if i else part[0]])) for i, (part, c) in enumerate(parts)]
    return node


class _Best:
    """The k best candidates of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def worst(self, rows: np.ndarray) -> float:
        """The lowest kth score of a group of queries: what a candidate has to reach."""
        return float(self.scores[rows, -1].min())

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], ids])
        order = np.lexsort((ids, -scores), axis=-1)[:, :k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> _Best:
    """The k highest inner products of each query with the vectors of other ids.

    Goes down both trees at once.  Over the balls of two nodes, no inner product
    exceeds that of the centres by more than the radii allow; pairs that cannot
    reach the worst kth score of the queries below are left out.
    """
    best = _Best(len(queries), k)

    def most(q: Node, nodes: list[Node]) -> np.ndarray:
        centers, radii = np.array([n.center for n in nodes]), np.array([n.radius for n in nodes])
        return (centers @ q.center + q.radius * np.linalg.norm(centers, axis=1)
                + radii * (np.linalg.norm(q.center) + q.radius)) * (1 + 1e-12) + 1e-6

    def visit(q: Node, nodes: list[Node]) -> None:
        """Search for the queries below ``q`` in the vectors below ``nodes``."""
        if not q.children:
            bounds = most(q, nodes)
            for i in np.argsort(-bounds):
                if bounds[i] < best.worst(q.rows):
                    break
                if nodes[i].children:
                    visit(q, nodes[i].children)
                else:
                    for at in range(0, len(nodes[i].rows), 1024):
                        rows = nodes[i].rows[at:at + 1024]
                        scores = queries[q.rows] @ vectors[rows].T
                        scores[query_ids[q.rows][:, None] == ids[rows][None, :]] = -np.inf
                        best.add(q.rows, scores, np.broadcast_to(ids[rows], scores.shape))
            return
        for child in q.children:
            bounds = most(child, nodes)
            near = [nodes[i] for i in np.argsort(-bounds) if bounds[i] >= best.worst(child.rows)]
            if near:
                visit(child, [c for n in near for c in (n.children or [n])])

    if len(queries) and len(vectors):
        visit(cover_tree(queries), [cover_tree(vectors)])
    return best


def top_inner_products(vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "vector", k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other vectors with
    the highest inner product, all if there are fewer.

    ``vector`` holds whole numbers (array<long>).  Null vectors, and those with
    nulls, take no part, nor do rows without an id; equal scores go to the smaller
    id.  Repeated rows count once.  Empty vectors take no part either, and a query
    meets only vectors of its own length.  Queries and
    vectors are compared in blocks of bounded size, whose results are merged.
    """
    rows = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("q"))
            .where("id is not null and size(v) > 0 and not exists(v, x -> x is null)").dropDuplicates(["id"]))
    n, asked = rows.agg(F.count("*"), F.count_if("q")).first()
    blocks, groups = max(1, -(-n // VECTORS_PER_BLOCK)), max(1, -(-asked // QUERIES_PER_BLOCK))
    block, group = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    # Every block of vectors meets every group of queries once.
    rows = rows.withColumn("length", F.size("v"))
    there = rows.select("id", "v", "length", block.alias("block"), every(groups).alias("group"))
    queries = rows.where("q").select("id", "v", "length", every(blocks).alias("block"), group.alias("group"))

    def compare(queries: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(there):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        # Doubles hold these products exactly up to 2 ** 53.
        q, v = (np.stack(x["v"].to_list()).astype(np.float64) for x in (queries, there))
        best = search(q, queries["id"].to_numpy(), v, there["id"].to_numpy(), k)
        found = np.isfinite(best.scores)
        return pd.DataFrame({"query_id": np.repeat(queries["id"].to_numpy(), found.sum(axis=1)), "vec_id": best.ids[found],
                             "score": best.scores[found].astype(np.int64)})

    found = queries.groupBy("length", "block", "group").cogroup(there.groupBy("length", "block", "group")).applyInPandas(
        compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embedding: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null if one is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 ``embeddings`` nearest to every twentieth one."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_inner_products(rows, F.col("vec_id") % 20 == 0)
