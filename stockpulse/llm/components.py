"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.common import stored

# Nodes of which a task remembers the component while it reads its links.
NODES_PER_TASK = 500_000


class Forest:
    """Which nodes (whole numbers) are connected; the smallest one stands for the others."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def top(self, x: int) -> int:
        above, top = self.above, x
        while (higher := above.get(top, top)) != top:
            top = higher
        while x != top:
            above[x], x = top, above.get(x, x)
        return top

    def connect(self, a: int, b: int) -> None:
        a, b = self.top(a), self.top(b)
        self.above[max(a, b)] = self.above[min(a, b)] = min(a, b)

    def stars(self) -> tuple[list[int], list[int]]:
        """Every node that another one stands for, and that other one."""
        nodes = [x for x, above in self.above.items() if x != above]
        return nodes, [self.top(x) for x in nodes]


def local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each node to the smallest one that a task's own links connect it to."""
    forest = Forest()

    def stars() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()) for nodes in forest.stars()], names=["u", "v"])

    for batch in batches:
        for a, b in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            forest.connect(a, b)
        if len(forest.above) > NODES_PER_TASK:
            yield stars()
            forest = Forest()
    yield stars()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node (long) of the undirected links ``a - b``.

    The component is the smallest node reachable.  Each task first connects what
    its own links connect, and what is left is connected again by as few tasks as
    can hold it.  If one was enough, that is all.  Else two steps alternate until nothing changes: every
    node hands its larger neighbours to its smallest neighbour, then its smaller
    ones.  Both keep the links connected and turn each component into a star.
    Each is one map-side combined ``min`` per node and one join, so a node with
    very many links is never held in one task.  Loops and nulls are ignored; no
    links give no rows.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    given = links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).where("u != v")
    edges = stored(given.mapInArrow(local_stars, "u long, v long").distinct(), "links")
    tasks = 1 + edges.count() // (NODES_PER_TASK // 2)  # a link has two nodes
    edges = stored(edges.coalesce(tasks).mapInArrow(local_stars, "u long, v long"), "links")
    before, now = None, state(edges)
    if tasks == 1:
        before = now
    while now[0] and now != before:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        edges = stored(edges, "links")
        before, now = now, state(edges)
    return edges.select("u", "v").union(edges.select("v", "v").distinct()).toDF("node", "component")
