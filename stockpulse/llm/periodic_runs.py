"""Stretches of a text that repeat the same words over and over (runs), and the text without the repeats.

A run is a stretch of words in which words ``period`` places apart are equal,
at least twice as long as its period, and no part of a longer such stretch.  The
words of a text are packed into a grammar first (Re-Pair): pairs that occur more
than once become new symbols, round after round.  Every run crosses the middle of
some symbol, so runs are looked for around those middles only, once for each symbol,
and then carried over to all places where the symbol stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.common import mixed

# The shortest run, in words, and the phrase that any such run holds twice.
SHORTEST = 12
PHRASE = SHORTEST // 2
# Places and periods that are compared at once.
COMPARED = 1_000_000


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))


class Phrases:
    """Names of all phrases whose lengths are powers of two; equal phrases of a length have equal names."""

    def __init__(self, words: np.ndarray):
        self.names = [np.unique(words, return_inverse=True)[1]]

    def level(self, k: int) -> np.ndarray:
        while len(self.names) <= k:
            last, half = self.names[-1], 1 << len(self.names) - 1
            pairs = last[:-half] * (last.max(initial=0) + 1) + last[half:]
            self.names.append(np.unique(pairs, return_inverse=True)[1])
        return self.names[k]

    def same(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, up to ``most``, going right (1) or left (-1)."""
        done = np.zeros(len(a), np.int64)
        for k in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
            size, names = 1 << k, self.level(k)
            # A match longer than a power of two may hold it twice.
            for _ in range(2):
                fits = np.flatnonzero(done + size <= most)
                x, y = ((v[fits] + done[fits] if step > 0 else v[fits] - done[fits] - size + 1) for v in (a, b))
                done[fits[names[x] == names[y]]] += size
        return done


def repeated_stretches(words: np.ndarray) -> np.ndarray:
    """Which words can stand in a run: those in a phrase of ``PHRASE`` words that occurs again close enough.

    A run holds each of its phrases twice, one period apart.  Words in no such
    phrase split the text; what is left of it is looked through again.
    """
    kept = np.ones(len(words), bool)
    phrase = mixed(words.astype(np.uint64))
    if len(words) < SHORTEST:
        return np.zeros(len(words), bool)
    phrase = sum(phrase[i:len(words) - PHRASE + 1 + i] * np.uint64(0x9E3779B97F4A7C15 + 2 * i * i) for i in range(PHRASE))
    while True:
        stretch = np.cumsum(~kept)
        inside = np.flatnonzero(kept[:len(phrase)] & (stretch[:len(phrase)] == stretch[PHRASE - 1:]))
        order = inside[np.lexsort((inside, phrase[inside], stretch[inside]))]
        again = (phrase[order[1:]] == phrase[order[:-1]]) & (stretch[order[1:]] == stretch[order[:-1]])
        starts = order[np.append(again, False) | np.append(False, again)] if len(order) else order
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + PHRASE, -1)
        found = np.cumsum(cover[:-1]) > 0
        if found.sum() == kept.sum():
            return found
        kept = found


def pairings(words: np.ndarray, kept: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Symbols made in each round: name, start, middle and end of every place where one stands.

    Of two overlapping pairs the more frequent one (by powers of two, then by a
    hash) becomes a symbol.  When no pair occurs again, neighbours are paired up
    until each stretch of ``kept`` words is one symbol.
    """
    start = np.flatnonzero(kept)
    end, name = start + 1, words[start]
    free = words.max(initial=0) + 1
    while True:
        joined = np.flatnonzero(end[:-1] == start[1:])
        if not len(joined):
            return
        _, pair, count = np.unique(name[joined] * free + name[joined + 1], return_inverse=True, return_counts=True)
        chance = mixed(np.arange(1, len(count) + 1, dtype=np.uint64)) >> np.uint64(12)
        rank = np.frexp(count)[1] + chance / 2.0 ** 52
        left = np.full(len(name) + 1, -1.0)  # rank of the pair that starts at a symbol
        if count.max() > 1:
            left[joined] = np.where(count > 1, rank, -1.0)[pair]
        else:
            left[joined] = 1.0
        before = np.append(-1.0, left[:-2])
        # Of equal pairs in a row (a a a a), every other one.
        first = np.flatnonzero((left[:-1] != before))
        place = np.arange(len(name)) - first[np.searchsorted(first, np.arange(len(name)), "right") - 1]
        following = np.append(left[1:-1], -1.0)
        taken = (left[:-1] > 0) & (left[:-1] >= before) & (left[:-1] >= following) & (place % 2 == 0)
        taken &= ~np.append(False, taken[:-1])
        at = np.flatnonzero(taken)
        number = np.zeros(len(name), np.int64)
        number[joined] = pair
        new = free + (number[at] if count.max() > 1 else np.arange(len(at)))
        free = new.max() + 1
        yield new, start[at], start[at + 1], end[at + 1]
        name[at], end[at] = new, end[at + 1]
        rest = np.ones(len(name), bool)
        rest[at + 1] = False
        name, start, end = name[rest], start[rest], end[rest]


def crossing_runs(words: np.ndarray, phrases: Phrases, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Runs between each ``start`` and ``end`` that cross the ``middle``: rows of number of the symbol, start, end, period."""
    found, padded = [], np.append(words, -1)
    # The words one period right of the middle belong to the run, or those one period left of it.
    for side, reach in ((0, end - middle), (-1, middle - start)):
        reach = np.minimum(reach, (end - start) // 2)
        symbol = np.repeat(np.arange(len(start)), reach)
        period = np.arange(1, len(symbol) + 1) - np.repeat(np.cumsum(reach) - reach, reach)
        a = middle[symbol] + side * period
        b = a + period
        near = (padded[a] == padded[b]) | (padded[a - 1] == padded[b - 1])
        symbol, period, a, b = symbol[near], period[near], a[near], b[near]
        right = phrases.same(a, b, end[symbol] - b, 1)
        left = phrases.same(a - 1, b - 1, a - start[symbol], -1)
        size = right + left + period
        large = (size >= SHORTEST) & (size >= 2 * period)
        found.append(np.stack([symbol, a - left, b + right, period], axis=1)[large])
    return np.concatenate(found)


def runs(words: np.ndarray) -> np.ndarray:
    """Rows of start, length, period of all runs of ``words`` (numbers), by start, then period."""
    kept = repeated_stretches(words)
    none = np.empty((0, 3), np.int64)
    if not kept.any():
        return none
    name, start, middle, end = np.concatenate([np.stack(symbols)[:, symbols[3] - symbols[1] >= SHORTEST] for symbols in pairings(words, kept)], axis=1)
    order = np.argsort(name, kind="stable")
    start, middle, end = start[order], middle[order], end[order]
    _, first, times = np.unique(name[order], return_index=True, return_counts=True)
    # Each symbol is looked at where it stands first, as many at once as fit.
    share = np.cumsum(end[first] - start[first]) // COMPARED
    phrases, places = Phrases(words), [none]
    for part in np.split(np.arange(len(first)), np.flatnonzero(np.diff(share)) + 1):
        at = first[part]
        inside = crossing_runs(words, phrases, start[at], middle[at], end[at])
        # Then its runs are carried over to every place where it stands.
        symbol = part[inside[:, 0]]
        run = np.repeat(np.arange(len(inside)), times[symbol])
        place = first[symbol[run]] + np.arange(len(run)) - np.repeat(np.cumsum(times[symbol]) - times[symbol], times[symbol])
        places.append(inside[run, 1:] + (start[place] - start[first[symbol[run]]])[:, None] * np.array([1, 1, 0]))
    found = np.unique(np.concatenate(places), axis=0)
    if not len(found):
        return none
    # Parts of a longer stretch with the same period go ...
    found = found[np.lexsort((-found[:, 1], found[:, 0], found[:, 2]))]
    reach = found[:, 1] + found[:, 2] * (len(words) + 1)
    found = found[np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])]
    # ... and so do multiples of the smallest period of a stretch.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    found[:, 1] -= found[:, 0]
    return found


def without_repeats(count: int, found: np.ndarray) -> np.ndarray:
    """Which of ``count`` words stay when each run keeps its first period only."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def with_periodic_runs(docs: DataFrame, text: str = "text", into: str = "repeats") -> DataFrame:
    """``docs`` with a struct ``into``: the ``runs`` (start, length, period, in words from 0)
    of each text, by start, then period, and the ``collapsed`` text.

    Words stand between ASCII blanks and keep their case.  The collapsed text has each
    run's first period only and one space between words.  Null, empty and blank texts
    have no run and collapse to an empty text.  A column named ``into`` is replaced.
    """
    @F.arrow_udf("runs array<struct<start long, length long, period long>>, collapsed string")
    def repeats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows, ends, collapsed = [np.empty((0, 3), np.int64)], [0], []
            for value in texts.cast(pa.binary()):
                words = (value.as_py() or b"").split()
                found = runs(word_numbers(words))
                rows.append(found)
                ends.append(ends[-1] + len(found))
                if len(found):
                    words = [words[i] for i in np.flatnonzero(without_repeats(len(words), found))]
                collapsed.append(b" ".join(words).decode())
            flat = np.concatenate(rows)
            flat = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(column)) for column in flat.T], fields=list(RUN))
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), pa.array(collapsed, pa.string())],
                                             names=["runs", "collapsed"])

    return docs.withColumn(into, repeats(F.col(text).cast("string")))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text) the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = with_periodic_runs(docs.select("doc_id", "text"))
    runs_of = F.col("repeats.runs")
    # The longest run; of equal ones the first, then the one with the smallest period.
    longest = F.array_max(F.transform(runs_of, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform(runs_of, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.select("doc_id", "repeats", longest.alias("best"), F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))).alias("lines"))
    return found.select(
        "doc_id", F.size("repeats.runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("repeats.collapsed", 256).alias("collapsed_sha256"))
