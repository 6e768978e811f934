"""Finding test questions and answers of a benchmark inside training documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import read_table, split_words, word_starts

# Bytes of benchmark text in one automaton.  A larger benchmark gets several,
# of which a task holds one at a time.
AUTOMATON_BYTES = 2_000_000
# Bytes of text that several automata go through before the next ones do.
TEXT_BYTES = 50_000_000


def build_automaton(items: list[tuple[str, bytes]], window: int) -> ahocorasick.Automaton | None:
    """One automaton over every ``window`` consecutive words of every item.

    Its values are the number of words and the ids of the items with that
    window; a shorter item is one window, an item without words none.
    """
    windows: dict[bytes, tuple[int, set]] = {}
    for item, text in items:
        words = split_words(text)
        width = min(window, len(words))
        for i in range(len(words) - width + 1 if words else 0):
            windows.setdefault(b" ".join(words[i:i + width]), (width, set()))[1].add(item)
    if not windows:
        return None
    automaton = ahocorasick.Automaton()
    for text, value in windows.items():
        automaton.add_word(f" {text.decode('latin-1')} ", value)
    automaton.make_automaton()
    return automaton


class _Text:
    """What is found in one text: hit words and items."""

    def __init__(self, text: bytes | None):
        self.text, words = text, split_words(text)
        self.line, self.count = f" {b' '.join(words).decode('latin-1')} ", len(words)
        self.marks, self.items = None, set()

    def search(self, automaton: ahocorasick.Automaton) -> None:
        for end, (width, found) in automaton.iter(self.line) if self.count else ():
            if self.marks is None:
                self.marks = np.zeros(self.count + 1, np.int64)
                self.blanks = np.flatnonzero(np.frombuffer(self.line.encode("latin-1"), np.uint8) == 32)
            last = int(np.searchsorted(self.blanks, end))
            self.marks[last - width] += 1
            self.marks[last] -= 1
            self.items |= found

    def found(self) -> tuple[int, int, list[str], list[dict]]:
        """Words, hit words, found items and hit spans (code points)."""
        if self.marks is None:
            return self.count, 0, [], []
        hit = np.cumsum(self.marks[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
        starts, ends = word_starts(self.text)
        return self.count, int(hit.sum()), sorted(self.items), [
            {"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(edges[::2], edges[1::2])]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = 10, into: str = "hits") -> DataFrame:
    """``docs`` with a struct ``into`` that says which benchmark items its text holds.

    ``n_words`` counts all words, ``n_hit`` those inside a run of ``window``
    words that also stands in an item; ``items`` are the ids (as text, sorted)
    of the items with such runs and ``spans`` the places in the original text
    (code points, end exclusive).  Null and empty texts have no words; items
    without words are never found; items with the same id count as one.  A column
    named ``into`` is replaced.  The benchmark has to fit into the driver's memory.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                             F.col(item_text).cast("string").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    pieces = max(1, -(-size // AUTOMATON_BYTES))
    parts = [spark.sparkContext.broadcast([tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(pieces)) == i).collect()])
             for i in range(pieces)]

    @F.arrow_udf("n_words long, n_hit long, items array<string>, spans array<struct<start long, end long>>")
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def automaton(i: int):
            return build_automaton([(key, bytes(value)) for key, value in parts[i].value], window)

        def searched(waiting: list[list[_Text]]) -> Iterator[pa.Array]:
            # Each automaton is built once for all texts that wait.
            for i in range(len(parts)):
                if automaton(i) is not None:
                    for text in chain.from_iterable(waiting):
                        text.search(automaton(i))
            for texts in waiting:
                rows = [text.found() for text in texts]
                yield pa.StructArray.from_arrays([
                    pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.list_(pa.string())),
                    pa.array([r[3] for r in rows], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["n_words", "n_hit", "items", "spans"])

        waiting, size = [], 0
        for texts in batches:
            waiting.append([_Text(value.as_py()) for value in texts.cast(pa.binary())])
            size += texts.nbytes
            if len(parts) == 1 or size > TEXT_BYTES:
                yield from searched(waiting)
                waiting, size = [], 0
        yield from searched(waiting)

    return docs.withColumn(into, hits(F.col(text).cast("string")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it stands in ``benchmark`` and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hits.items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("hits.n_hit") > 0).alias("contaminated"), "hits.spans")
