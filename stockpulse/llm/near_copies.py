"""Which documents are near copies of each other: a join on the Jaccard
similarity of their word n-grams.

Two documents link when the sets of their n-grams overlap by ``similarity``
or more; components of linked documents are groups of copies.  The join
never lists all pairs of a group:

1. Documents with equal sets form one class, and only classes are compared.
2. Sets that are similar enough differ in few n-grams.  When the n-grams are
   dealt into parts by hash, some parts stay equal, and a hash of such a part
   brings the two sets together (:func:`meeting_keys`).
3. Classes that meet are compared in blocks of bounded size by signature
   trees: each node holds the OR of its sets' bitmaps and their range of
   sizes, and pairs of nodes that cannot overlap enough are dropped together.
   Sets already known to be connected are not compared again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.common import blank_word_hashes, mixed, read_table, stored
from stockpulse.llm.components import Forest, connected_components

# Parts of a small set that make up one key, and the most differences for that.
PARTS_TOGETHER = 3
MOST_KEYED_TOGETHER = 5
# Differences per part of a larger set, and the chance that two that link have no key in common.
DIFFERENCES_PER_PART = 1.6
MISSED = 1e-7
# Keys that a task looks through at once for sets that meet.
KEYS_TOGETHER = 1_000_000
# Sets compared with each other in one task, and leaves below one tree node.
BLOCK = 1500
FANOUT = 16
BITMAP_WORDS = 16
# Sets of a large group that stand in each of its blocks.
ANCHORS = 20
# Most classes whose ids are sent to every task.
MAX_BROADCAST_ROWS = 1_000_000


def ngram_hashes(text: bytes | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word runs of a text.

    A shorter text has its whole sequence as its only run; no words, no runs.
    """
    h = blank_word_hashes(text)
    if not len(h):
        return h
    width = min(n, len(h))
    h = mixed(h)
    out = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i:len(h) - width + 1 + i]
    out = np.sort(mixed(out))
    return out[np.concatenate([[True], out[1:] != out[:-1]])]


@lru_cache(maxsize=4096)
def _size_class(size: int, similarity: float) -> tuple[int, int]:
    """First and last size of the class of a set size.

    Classes are wide enough that the sizes of two linked sets lie in one class
    or in two neighbouring ones.
    """
    first = last = 1
    while size > last:
        first = last + 1
        last = int(first * max(1.5, 1 / similarity))
    return first, last


def _differences(size: int, similarity: float) -> int:
    """In how many n-grams a set of ``size`` can differ from a larger one that links with it."""
    return int(size * (1 - similarity) / similarity + 1e-9)


@lru_cache(maxsize=256)
def _dealing(largest: int, similarity: float) -> tuple[int, int, int]:
    """Parts to deal the n-grams of a set into, least n-grams of a part that counts, and
    how often to deal them, if the smaller of two sets is of the class up to ``largest``.

    A part is equal in both sets if none of their differences falls into it.  Sets
    are dealt so often that all counted parts differ with a probability below
    ``MISSED``.
    """
    first = _size_class(largest, similarity)[0]
    parts = max(2, round(_differences(largest, similarity) / DIFFERENCES_PER_PART))
    while True:
        least = max(2, round(first / parts / 1.5))
        chance = 1.0
        for size in (first, largest):
            common = int(size * 2 * similarity / (1 + similarity))
            few = sum(math.exp(math.lgamma(common + 1) - math.lgamma(i + 1) - math.lgamma(common - i + 1)
                               - i * math.log(parts) + (common - i) * math.log1p(-1 / parts)) for i in range(min(least, common + 1)))
            chance = min(chance, (1 - 1 / parts) ** _differences(size, similarity) * (1 - few))
        times = math.log(MISSED) / math.log1p(-chance) / parts
        if times > 0.9:
            return parts, least, math.ceil(times)
        parts = int(parts * 0.95)  # very large sets do with fewer, larger parts


@lru_cache(maxsize=64)
def _together(parts: int) -> np.ndarray:
    return np.array(list(combinations(range(parts), PARTS_TOGETHER)))


def _part_sums(grams: np.ndarray, parts: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and size of each part, for each time that ``grams`` are dealt by hash."""
    seeds = mixed(np.arange(1, times + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    h = mixed(grams[None, :] ^ seeds[:, None])
    low, high = h & np.uint64(0xFFFFFFFF), h >> np.uint64(32)
    part = ((high * np.uint64(parts)) >> np.uint64(32)).astype(np.int64) + np.arange(times)[:, None] * parts
    part, count = part.ravel(), times * parts
    # Sums of 32-bit numbers are exact in doubles.
    sums = [np.bincount(part, x.ravel().astype(np.float64), count).astype(np.uint64) for x in (low, high)]
    return mixed(mixed(sums[0] + np.arange(count, dtype=np.uint64)) ^ sums[1]), np.bincount(part, minlength=count)


def meeting_keys(grams: np.ndarray, similarity: float) -> np.ndarray:
    """Keys of which two different sets that link have at least one in common.

    A set gets keys for its class of sizes, and for the class below if a smaller
    set of that class could link with it.  Small sets are dealt into a few more
    parts than they can differ in, and the parts that then must be equal make up
    one key.  For larger sets each part with enough n-grams is a key, so that a
    passage that many documents share does not bring them together.
    """
    if not len(grams):
        return np.empty(0, np.uint64)
    first, last = _size_class(len(grams), similarity)
    keys = [np.empty(0, np.uint64)]
    for largest in [last] + [first - 1] * (first - 1 >= similarity * len(grams) - 1e-9):
        differences = _differences(largest, similarity)
        if not differences:
            continue
        if differences <= MOST_KEYED_TOGETHER:
            part = _part_sums(grams, differences + PARTS_TOGETHER, 1)[0]
            part = part[_together(len(part))].sum(axis=1, dtype=np.uint64)
        else:
            parts, least, times = _dealing(largest, similarity)
            part, size = _part_sums(grams, parts, times)
            part = part[size >= least]
        keys.append(mixed(part + np.uint64(largest)))
    return np.concatenate(keys)


def _set_hash(grams: np.ndarray) -> int | None:
    if not len(grams):
        return None
    total = np.array([np.sum(mixed(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64) + np.uint64(len(grams))])
    return int(mixed(total).view(np.int64)[0])


def with_ngram_set(docs: DataFrame, text: str, n: int, similarity: float | None = None) -> DataFrame:
    """``docs`` with a struct ``_set``: the number of distinct n-grams ``size``,
    their joint hash ``id`` (null without words) and, with a ``similarity``, the
    ``keys`` under which the set meets similar ones."""
    kind = "size long, id long" + ", keys array<long>" * (similarity is not None)

    @F.arrow_udf(kind)
    def ngram_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, ids, keys, ends = [], [], [], [0]
            for value in texts.cast(pa.binary()):
                grams = ngram_hashes(value.as_py(), n)
                sizes.append(len(grams))
                ids.append(_set_hash(grams))
                if similarity is not None:
                    keys.append(meeting_keys(grams, similarity).view(np.int64))
                    ends.append(ends[-1] + len(keys[-1]))
            columns = [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())]
            if similarity is not None:
                flat = np.concatenate([*keys, np.empty(0, np.int64)])
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)))
            yield pa.StructArray.from_arrays(columns, names=["size", "id", "keys"][:len(columns)])

    return docs.withColumn("_set", ngram_set(F.col(text).cast("string")))


def local_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set ids and the keys under which they meet (key, id), from each set's id and list of keys.

    Sets that meet within a task are connected there.  Only the smallest of them goes
    on with their keys; each other one shares a key of its own with it.  So a key has
    a few rows for each task, however many sets have it.
    """
    ids, keys, held = [], [], 0

    def met() -> pa.RecordBatch:
        key, node = np.concatenate(keys), np.concatenate(ids)
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        again = key[1:] == key[:-1]
        pairs = np.stack([node[:-1], node[1:]])[:, again & (node[1:] != node[:-1])]
        pairs = pairs[:, np.lexsort(pairs)]
        forest = Forest()
        for a, b in pairs[:, np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))[:pairs.shape[1]]].T.tolist():
            forest.connect(a, b)
        others, least = (np.array(x, np.int64) for x in forest.stars())
        order = np.argsort(others)
        others, least = others[order], least[order]
        first = np.append(True, ~again)
        key, node = key[first], node[first]
        if len(others):
            at = np.minimum(np.searchsorted(others, node), len(others) - 1)
            node = np.where(others[at] == node, least[at], node)
        own = mixed(mixed(others.view(np.uint64)) + np.uint64(1)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([key, own, own])), pa.array(np.concatenate([node, others, least]))],
                                          names=["key", "id"])

    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            rows = batch.slice(start, 100)
            keys.append(rows["keys"].flatten().to_numpy())
            ids.append(np.repeat(rows["id"].to_numpy(), rows["keys"].value_lengths().to_numpy()))
            held += len(keys[-1])
            if held > KEYS_TOGETHER:
                yield met()
                ids, keys, held = [], [], 0
    if held:
        yield met()


class _Groups:
    """Union-find over the sets of one block."""

    def __init__(self, start: np.ndarray):
        self.root = start.copy()

    def join(self, a: int, b: int) -> bool:
        x, y = self.root[a], self.root[b]
        if x == y:
            return False
        self.root[self.root == max(x, y)] = min(x, y)
        return True


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    maps = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    for row, grams in zip(maps, sets):
        bit = grams % np.uint64(64 * BITMAP_WORDS)
        np.bitwise_or.at(row, (bit >> np.uint64(6)).astype(np.intp), np.uint64(1) << (bit & np.uint64(63)))
    return maps


def _ones(maps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(maps).sum(axis=-1, dtype=np.int64)


def _may_link(a: np.ndarray, b: np.ndarray, tree: dict, similarity: float) -> np.ndarray:
    """Whether some set below node a and some set below node b can be similar enough.

    A bit that one side has and the other lacks stands for an n-gram that they
    do not share, so a set shares at most its size less those bits.
    """
    common = _ones(tree["bits"][a] & tree["bits"][b])
    most = np.minimum(np.minimum(tree["most"][a], tree["slack"][a] + common),
                      np.minimum(tree["most"][b], tree["slack"][b] + common))
    least = tree["least"][a] + tree["least"][b]
    return most * (1 + similarity) >= similarity * least - 1e-6


def _signature_tree(sets: list[np.ndarray]) -> list[dict]:
    """Levels from the leaves to the root; a node stands for ``FANOUT`` below it.

    Of the sets below it, a node has the OR of the bitmaps, the smallest and
    largest size, and the most n-grams that share a bit with another one.
    """
    size, bits = np.array([len(s) for s in sets]), _bitmaps(sets)
    levels = [{"bits": bits, "least": size, "most": size, "slack": size - _ones(bits)}]
    while len(levels[-1]["least"]) > 1:
        below, starts = levels[-1], np.arange(0, len(levels[-1]["least"]), FANOUT)
        levels.append({"bits": np.bitwise_or.reduceat(below["bits"], starts), "least": np.minimum.reduceat(below["least"], starts),
                       "most": np.maximum.reduceat(below["most"], starts), "slack": np.maximum.reduceat(below["slack"], starts)})
    return levels


def linked_sets(sets: list[np.ndarray], similarity: float, known: np.ndarray | None = None,
                wanted: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect what all pairs of similar non-empty ``sets`` would connect.

    ``known`` numbers groups that are connected already; ``wanted`` marks sets
    of which a pair needs at least one.
    """
    if len(sets) < 2:
        return []
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sets = [sets[i] for i in order]
    order = np.array(order)
    groups = _Groups(np.arange(len(sets)) if known is None else np.unique(known[order], return_inverse=True)[1])
    levels = _signature_tree(sets)
    a = b = np.zeros(1, np.int64)
    step = np.arange(FANOUT)
    for tree in levels[-2::-1]:
        found_a, found_b = [], []
        for lo in range(0, len(a), 512):
            x = np.repeat(a[lo:lo + 512, None] * FANOUT + step, FANOUT, axis=1).ravel()
            y = np.tile(b[lo:lo + 512, None] * FANOUT + step, (1, FANOUT)).ravel()
            keep = (x <= y) & (y < len(tree["least"])) & ((x < y) | (tree is not levels[0]))
            x, y = x[keep], y[keep]
            if tree is levels[0]:
                keep = groups.root[x] != groups.root[y]
                if wanted is not None:
                    keep &= wanted[order[x]] | wanted[order[y]]
                x, y = x[keep], y[keep]
            keep = _may_link(x, y, tree, similarity)
            found_a.append(x[keep])
            found_b.append(y[keep])
        a, b = np.concatenate(found_a), np.concatenate(found_b)
    links, at, step = [], 0, 64
    while at < len(a):
        for x, y in zip(a[at:at + step].tolist(), b[at:at + step].tolist()):
            if groups.root[x] != groups.root[y]:
                shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if shared >= similarity * (len(sets[x]) + len(sets[y]) - shared) - 1e-9 and groups.join(x, y):
                    links.append((int(order[x]), int(order[y])))
        left = np.flatnonzero(groups.root[a[at + step:]] != groups.root[b[at + step:]]) + at + step
        a, b, at, step = a[left], b[left], 0, min(4096, 2 * step)
    return links


def _compared(docs: DataFrame, placed: DataFrame, doc_id: str, text: str, n: int, similarity: float,
              small: bool) -> DataFrame:
    """Links ``a, b`` between the classes ``placed`` (block, id, doc, known, wanted) in one block."""
    source = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("string").alias("text"))
    here = source.withColumn("_hash", F.xxhash64("text")).join(
        F.broadcast(placed) if small else placed,
        F.col("_id").eqNullSafe(F.col("doc.doc_id")) & (F.col("_hash") == F.col("doc.text_hash")))
    here = (here.select("block", "id", "known", "wanted", F.col("text").cast("binary").alias("text"))
            .repartition("block").dropDuplicates(["block", "id", "wanted"]))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [ngram_hashes(text, n) for text in rows["text"]]
        ids = rows["id"].to_numpy()
        links = linked_sets(sets, similarity, rows["known"].to_numpy(), rows["wanted"].to_numpy())
        return pd.DataFrame({"a": ids[[x for x, _ in links]], "b": ids[[y for _, y in links]]}, dtype="int64")

    return here.groupBy("block").applyInPandas(compare, "a long, b long")


def _blocks(nodes: DataFrame, total: int) -> DataFrame:
    """The blocks in which classes that share keys (component, members) first meet.

    Small groups share a block.  A large group is dealt to several, and a few of
    its classes, the anchors, stand in all of them, so that the copies of one
    text are connected across blocks.
    """
    shared = F.struct(F.lit(None).cast("long").alias("of"),
                      F.pmod(F.xxhash64("component"), F.lit(max(1, 2 * total // BLOCK))).alias("nr"))
    dealt = F.ceil(F.col("members") / BLOCK)

    def at(nr: Column) -> Column:
        return F.struct(F.col("component").alias("of"), nr.alias("nr"))

    blocks = (F.when(F.col("members") <= BLOCK // 4, F.array(shared))
              .when(F.pmod(F.xxhash64("id", F.lit(1)), "members") < ANCHORS, F.transform(F.sequence(F.lit(0), dealt - 1), at))
              .otherwise(F.array(at(F.pmod(F.xxhash64("id"), dealt)))))
    return nodes.select("id", "doc", F.explode(blocks).alias("block"), F.col("id").alias("known"), F.lit(True).alias("wanted"))


def _rest(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Blocks for the pairs that the first blocks of large groups left out.

    Most classes of a large group are connected by now.  Each one outside the
    largest connected part still has to meet every class of the group.
    """
    known = connected_components(links).toDF("id", "known")
    large = nodes.where(F.col("members") > BLOCK).join(known, "id", "left").withColumn("known", F.coalesce("known", "id"))
    parts = large.groupBy("component", "known").agg(F.count("*").alias("n"))
    main = parts.groupBy("component").agg(F.max(F.struct("n", "known")).alias("main"))
    large = large.join(main, "component").withColumn("outside", F.col("known") != F.col("main.known"))
    slices = F.ceil(F.col("members") / (BLOCK // 2))
    outer = F.ceil((F.col("members") - F.col("main.n")) / (BLOCK // 2))

    def at(i: Column, j: Column) -> Column:
        return F.struct(F.col("component").alias("of"), i.alias("outer"), j.alias("nr"))

    h = F.xxhash64("id")
    every = large.where("members > main.n").select(
        "id", "doc", "known", F.lit(False).alias("wanted"),
        F.explode(F.transform(F.sequence(F.lit(0), outer - 1), lambda i: at(i, F.pmod(h, slices)))).alias("block"))
    outside = large.where("outside").select(
        "id", "doc", "known", F.lit(True).alias("wanted"),
        F.explode(F.transform(F.sequence(F.lit(0), slices - 1), lambda j: at(F.pmod(h, outer), j))).alias("block"))
    return every.unionByName(outside)


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5,
                similarity: float = 0.8) -> DataFrame:
    """Groups of documents with similar texts, one row per row of ``docs``.

    Returns ``doc_id``, ``text_hash`` (xxhash64), ``n_shingles`` (distinct ``n``-word runs between blanks,
    A-Z lower-cased; a shorter text is one run), ``class_id`` (equal for equal
    sets), ``group_id`` (equal for documents connected by links) and
    ``component_id`` (smallest document id of the group).  A null, empty or
    blank text links with nothing: its class and group are null and its
    component is its own id.  Repeated rows and ids are documents like others.
    """
    signed = with_ngram_set(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")),
                            "text", n, similarity)
    signed = stored(signed.select("doc_id", F.xxhash64("text").alias("text_hash"), "_set.*"), "sets")
    worded = signed.where("id is not null")
    keys = worded.where(F.size("keys") > 0).select("id", "keys").mapInArrow(local_meetings, "key long, id long")
    first = F.min("id").over(Window.partitionBy("key"))
    met = connected_components(keys.select(first.alias("a"), F.col("id").alias("b")).where("a < b"))
    met = met.join(met.groupBy("component").agg(F.count("*").alias("members")), "component")
    # Pre-aggregated by class, so that a class with very many copies costs no more.
    classes = worded.groupBy("id").agg(F.min(F.struct("doc_id", "text_hash")).alias("doc"), F.min("doc_id").alias("least"))
    nodes = stored(classes.join(met.withColumnRenamed("node", "id"), "id").select("id", "component", "members", "doc"), "classes")
    total, largest = nodes.agg(F.count("*"), F.max("members")).first()
    small = total <= MAX_BROADCAST_ROWS
    links = stored(_compared(docs, _blocks(nodes, total), doc_id, text, n, similarity, small), "links")
    if (largest or 0) > BLOCK:
        links = links.union(_compared(docs, _rest(nodes, links), doc_id, text, n, similarity, False))
    groups = connected_components(links).toDF("id", "group_id")
    least = classes.join(groups, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"), "least")
    smallest = least.groupBy("group_id").agg(F.min("least").alias("component_id"))
    return (signed.join(least.join(smallest, "group_id"), "id", "left")
            .select("doc_id", "text_hash", F.col("size").alias("n_shingles"), F.col("id").alias("class_id"), "group_id",
                    F.when(F.col("id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5,
                      similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Documents without words stay.
    """
    groups = stored(near_copies(docs, doc_id, text, n, similarity).where("class_id is not null"), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = groups.groupBy("group_id").agg(F.min(order).alias("kept"))
    # What to do with rows of an id and text: of those to keep, equal ones stay once.
    rows = groups.join(kept, "group_id").groupBy("doc_id", "text_hash").agg(
        F.min((order == F.col("kept")).cast("int")).alias("keep"), F.count("*").alias("n"))
    marks = stored(rows.where("keep = 0 or n > 1").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("keep").alias("_keep")), "marks")
    marks = F.broadcast(marks) if marks.count() <= MAX_BROADCAST_ROWS else marks
    # The columns stay together in one, so that their names don't matter.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("id"),
                       F.xxhash64(F.col(text).cast("string")).alias("hash"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash"))
    once = (rows.join(marks.where("_keep = 1"), same).groupBy("_id", "_hash")
            .agg(F.min_by("row", F.xxhash64("row")).alias("row")))
    return rows.join(marks, same, "left_anti").select("row.*").unionByName(once.select("row.*"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` whose sets of three-word runs overlap by 90 % or more."""
    groups = near_copies(read_table(spark, data_dir, "documents"), n=3, similarity=0.9)
    return groups.select("doc_id", "n_shingles", "component_id", "class_id")
