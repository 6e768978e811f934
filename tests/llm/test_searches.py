"""Vector search, benchmark hits, licences and personal data against plain searches."""

import re

import numpy as np
from pyspark.sql import functions as F

from stockpulse.llm import decontamination, licences, personal_data, vector_search
from stockpulse.llm.licence_texts import PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_best_vectors_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS_PER_BLOCK", 300)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 40)
    monkeypatch.setattr(vector_search, "LEAF", 16)
    rng = np.random.default_rng(4)
    around = rng.normal(size=(6, 8))
    vectors = {i: np.floor(64 * (around[i % 6] * (i % 6 < 5) + rng.normal(size=8) / 9)).astype(int) for i in range(900)}
    vectors |= {i: vectors[5] for i in range(900, 1200)}  # many equal scores
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(2000, None), (2001, [None] * 8), (None, [1] * 8), (0, vectors[0].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {}
    for r in vector_search.top_inner_products(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    table = np.stack(list(vectors.values()))
    for q in range(0, 1200, 20):
        scores = table @ vectors[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:20]
        assert found.pop(q) == [(i, -s) for s, i in best]
    assert not found


def test_vectors_of_other_lengths_are_apart(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [1, 2, 3]), (3, []), (20, [1, 1, 1])], "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(df, F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in found} == {(0, 1, 1, 11), (20, 1, 2, 6)}
    assert vector_search.top_inner_products(df.limit(0), F.lit(True)).collect() == []


def test_embeddings_become_whole_numbers(spark):
    df = spark.createDataFrame([(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (5, [float("inf"), 0.0])], "i int, e array<float>")
    assert [r.v for r in df.orderBy("i").select(vector_search.whole_numbers(F.col("e")).alias("v")).collect()] == [[32, -1], None, None, None, None]


def test_benchmark_hits_equal_a_search_for_each_window(spark, sf0001, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 2000)
    monkeypatch.setattr(decontamination, "TEXT_BYTES", 300_000)
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    items += [(900, "Short one!"), (901, None), (902, " ... "), (903, items[0][1])]
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    texts += [None, "", "é short ONE.", items[0][1].upper(), "x " + items[1][1][20:] + " short one", "short, one short one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    windows = {}
    for item, text in items:
        words = WORD.findall(low(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    hits = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    for r in hits.collect():
        words = WORD.findall(low(r.text))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        assert (r.hits.n_words, r.hits.n_hit, r.hits.items) == (len(words), len(hit), sorted(found))
        assert sum(len(WORD.findall(low(r.text[s.start:s.end]))) for s in r.hits.spans) == len(hit)


def test_licence_phrases_equal_a_search_for_each_phrase(spark, sf0001):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    texts += [None, "", "MIT License mit license", "cc by cc by", "gnu gnu general public license", "the apache apache license",
              "Permission is hereby granted, free of charge, to any person obtaining a copy of this program"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licences.with_licences(docs).collect():
        words = WORD.findall(low(r.text))
        expected = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
                    if words[i:i + len(phrase.split())] == phrase.split()]
        assert r.licences.n_words == len(words)
        assert sorted((s.word, s.label) for s in r.licences.named) == sorted(expected)
    quoted = licences.with_licences(docs).where(f"doc_id = {len(texts) - 1}").first().licences.spans
    assert any(s.label == "mit" and s.word == 0 and s.end >= 14 for s in quoted)


def plain_spans(text):
    """The formats as plain patterns, checked afterwards."""
    found = []
    for kind, pattern in enumerate([r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]):
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                    12 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15][kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_known_formats_equal_plain_patterns(spark, sf001):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").where("text rlike '[0-9@]'").collect()]
    # Made-up addresses and numbers at the edges of the formats.
    texts += [None, "", "a@b.c%d@e.f x@y z@-.- é@ü.de", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.0004 1.2.3", "10.0.0.1 0.0.0.0 1.2.3.000 0256.0.0.1", "4111 1111 1111 1111, 4111-1111-1111-1112",
              "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0 1 2", "4111111111111111 4111111111111111  4111111111111111", "+1 (555) 010-0199 +12 +1--2 + 3",
              "ä😀 me@mail.example.com", "+49 30 1234567 +49 30 1234567.", "a" * 50_000, "1" * 30_000, "0 " * 20_000, "a@" * 2000, "1." * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for r in docs.select("text", personal_data.known_formats(F.coalesce("text", F.lit(""))).alias("known")).collect():
        assert [(s.start, s.rank, s.end) for s in r.known] == plain_spans(r.text), (r.text or "")[:80]


def test_contexts_of_known_formats_find_other_identifiers(spark):
    # Made-up customers; the last number has no known format.
    texts = [f"Order from a shop. Contact: user{i}@mail.example.com now" for i in range(40)] + ["Contact: 5550-1234 soon", "Year 20261 was fine", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.personal] for r in personal_data.with_personal_data(docs).collect()}
    assert found[40] == [("context", "5550-1234")] and found[41] == [] and found[42] == []
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert clean[0] == "Order from a shop. Contact: [EMAIL] now" and clean[40] == "Contact: [CONTEXT] soon" and clean[42] is None


def test_identifiers_behind_common_words_stay(spark):
    # Made-up addresses, behind a word that mostly stands before other words and behind one that never does.
    texts = [f"Write to the user{i}@mail.example.com or the shop on the corner. Reach:buyer{i}@mail.example.com" for i in range(40)]
    texts += ["Music of the 1990s", "Reach: 5550-1234 soon"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert clean[40] == "Music of the 1990s" and clean[41] == "Reach: [CONTEXT] soon"
    assert clean[0] == "Write to the [EMAIL] or the shop on the corner. Reach:[EMAIL]"


def test_columns_with_names_of_results_stay(spark):
    # A made-up address among columns named like those that the search adds.
    docs = spark.createDataFrame([(1, "me@mail.example.com", "x", 7, 8)], "doc_id long, text string, known string, personal int, `row` int")
    assert [tuple(r) for r in personal_data.without_personal_data(docs).collect()] == [(1, "[EMAIL]", "x", 7, 8)]
    assert personal_data.without_personal_data(docs.limit(0)).collect() == []
