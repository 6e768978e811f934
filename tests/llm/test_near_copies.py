"""Groups of near copies against a comparison of all pairs."""

import random

import numpy as np
import pytest

from stockpulse.llm import near_copies as nc


def brute_force(texts: dict, n: int, similarity: float) -> dict:
    sets = {}
    for key, text in texts.items():
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    root = {key: key for key in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if a < b and both and both >= similarity * (len(sets[a]) + len(sets[b]) - both) - 1e-9:
                x, y = sorted((root[a], root[b]))
                root = {k: x if r == y else r for k, r in root.items()}
    return {key: (len(sets[key]), root[key]) for key in texts}


def made_up_texts(seed: int, groups: int, copies: int) -> dict:
    """Texts of 1 to 300 words with copies in which every few words are changed."""
    rng, texts = random.Random(seed), {}
    vocabulary = [f"w{i}" for i in range(400)]
    for _ in range(groups):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 4, 9, 20, 40, 80, 300]))]
        for _ in range(rng.randint(1, copies)):
            words = [w if rng.random() > 0.012 else rng.choice(vocabulary) for w in base]
            texts[len(texts)] = " ".join(words)
    texts |= {len(texts): None, len(texts) + 1: "", len(texts) + 2: " \n", len(texts) + 3: texts[0].upper()}
    return texts


@pytest.mark.parametrize("n, similarity", [(3, 0.9), (5, 0.8)])
def test_groups_equal_those_of_all_pairs(spark, n, similarity, monkeypatch):
    texts = made_up_texts(n, 60, 9)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in nc.near_copies(docs, n=n, similarity=similarity).collect()}
    assert found == brute_force(texts, n, similarity)


def test_a_group_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(nc, "BLOCK", 24)
    monkeypatch.setattr(nc, "ANCHORS", 2)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = {i: " ".join(w if rng.random() > 0.012 else f"x{rng.randrange(9)}" for w in base) for i in range(150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in nc.near_copies(docs, n=3, similarity=0.9).collect()}
    assert found == brute_force(texts, 3, 0.9)


@pytest.mark.parametrize("size, similarity", [(12, 0.9), (30, 0.8), (70, 0.9), (400, 0.8), (3000, 0.9)])
def test_linked_sets_have_a_key_in_common(size, similarity):
    rng = np.random.default_rng(size)
    for _ in range(50):
        x = np.unique(rng.integers(0, 2 ** 64, size, np.uint64))
        # The least similar set that still links: it lacks some n-grams and has others.
        gone = int(len(x) * (1 - similarity) / (1 + similarity))
        y = np.unique(np.concatenate([x[rng.permutation(len(x))[gone:]], rng.integers(0, 2 ** 64, gone, np.uint64)]))
        assert np.intersect1d(nc.meeting_keys(x, similarity), nc.meeting_keys(y, similarity)).size or not gone


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g"), (2, "A b c d e f g"), (2, "A b c d e f g"), (7, "x y"), (None, None), (9, ""), (None, "x y")]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, class_id long")
    kept = nc.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text or "") for r in kept.collect()) == [(-1, ""), (2, "A b c d e f g"), (7, "x y"), (9, "")]
    assert nc.one_of_each_group(docs.limit(0)).count() == 0
