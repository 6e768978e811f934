"""Components against a search through all links."""

import random

import pytest

from stockpulse.llm import components


@pytest.mark.parametrize("nodes", [5, 60, 500_000])
def test_components_of_chains_stars_and_pairs(spark, monkeypatch, nodes):
    monkeypatch.setattr(components, "NODES_PER_TASK", nodes)
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(1, 1), (None, 2), (3, None)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for node in sorted(near):
        todo = [] if node in expected else [node]
        while todo:
            x = todo.pop()
            if x not in expected:
                expected[x] = node
                todo += near[x]
    rng.shuffle(links)
    df = spark.createDataFrame(links, "a long, b long").repartition(5)
    assert {r.node: r.component for r in components.connected_components(df).collect()} == expected
    assert components.connected_components(df.limit(0)).count() == 0
