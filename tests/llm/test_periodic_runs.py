"""Runs found through a grammar equal those found by comparing every word with every later one."""

import random

import numpy as np
import pytest

from stockpulse.llm.periodic_runs import runs, with_periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 8, 40])
def test_runs_equal_a_plain_search(letters):
    draw = random.Random(letters)
    for _ in range(300):
        words = [draw.randrange(letters) for _ in range(draw.randrange(100))]
        for _ in range(draw.randrange(4)):
            start, period = draw.randrange(100), draw.randrange(1, 15)
            for i in range(start + period, min(len(words), start + 60)):
                words[i] = words[i - period]
        assert [tuple(r) for r in runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_long_runs():
    assert runs(np.resize(np.arange(700), 100_000)).tolist() == [[0, 100_000, 700]]
    assert runs(np.zeros(50_000, np.int64)).tolist() == [[0, 50_000, 1]]


def test_texts_collapse_to_the_first_period(spark):
    rows = [(1, "say  it " * 8 + "Again\n"), (2, None), (3, " \n "), (4, "one two " * 12), (5, "no runs here"), (5, "no runs here")]
    df = spark.createDataFrame(rows, "repeats long, text string")
    found = with_periodic_runs(df, into="found").orderBy("repeats").collect()
    assert [[tuple(run) for run in r.found.runs] for r in found] == [[(0, 16, 2)], [], [], [(0, 12, 1)], [], []]
    assert [r.found.collapsed for r in found] == ["say it Again", "", "", "one two", "no runs here", "no runs here"]
    assert with_periodic_runs(df.limit(0)).collect() == []
