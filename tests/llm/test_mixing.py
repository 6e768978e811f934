"""Mixes reach the shares wanted and equal a plain raking loop."""

import pytest

from stockpulse.llm import mixing


def plain_raking(cells, wanted, kept):
    """Weights of {(source, lang, topic): tokens} after many rounds."""
    total = sum(cells.values()) * kept
    weight = {key: n * kept for key, n in cells.items()}
    for _ in range(200):
        for i, shares in enumerate(wanted):
            for value, share in shares.items():
                now = sum(w for key, w in weight.items() if key[i] == value)
                weight |= {key: min(w * share * total / now, cells[key]) for key, w in weight.items() if key[i] == value}
    return weight


def test_weights_equal_a_plain_loop_on_all_three_columns(spark):
    cells = {(s, lang, t): 100.0 + 37 * i for i, (s, lang, t) in enumerate((s, lang, t) for s in ("a", "b", None) for lang in ("en", "de") for t in ("law", "other"))}
    wanted = [{"a": 0.4, "b": 0.3, None: 0.3}, {"en": 0.55, "de": 0.45}, {"law": 0.5, "other": 0.5}]
    df = spark.createDataFrame([(*key, n) for key, n in cells.items()], "source string, lang string, topic string, tokens double")
    targets = {"source": {"a": 0.4, "b": 0.3}, "lang": {"en": 0.55, "de": 0.45}, "topic": {"law": 0.5}}
    found, report = mixing.raked(df, mixing.POWERS, 0.2, targets)  # so little that no group runs out
    plain = plain_raking(cells, wanted, 0.2)
    for r in found.collect():
        assert r.weight == pytest.approx(plain[r.source, r.lang, r.topic], rel=0.02)
    assert report.count() == 7 and all(r.taken == pytest.approx(r.wanted, rel=0.01) for r in report.collect())


def test_groups_with_too_few_tokens_are_reported(spark):
    df = spark.createDataFrame([("a", "en", "x", 10.0), ("b", "en", "x", 990.0)], "source string, lang string, topic string, tokens double")
    found, report = mixing.raked(df, mixing.POWERS, 0.5, {"source": {"a": 0.5}})
    assert {r.source: r.weight for r in found.collect()}["a"] == 10
    assert {(r.column, r.value): (round(r.wanted), round(r.taken)) for r in report.collect()}["source", "a"] == (250, 10)
    with pytest.raises(ValueError):
        mixing.raked(df, mixing.POWERS, 0.5, {"source": {"a": 0.7, "b": 0.7}})


def test_sample_reaches_target_and_keeps_columns(spark):
    rows = [(i, "the court\n and  a contract" if i % 4 else "der server", "de" if i % 5 == 0 else "en", "s", i) for i in range(4000)] + [(5000, None, None, None, 1), (5001, " ", "en", "s", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _cell int")
    kept = mixing.mixed_sample(docs, targets={"lang": {"de": 0.4}}, kept=0.4).collect()
    tokens = {lang: sum(r.mix.tokens for r in kept if r.lang == lang) for lang in ("de", "en")}
    assert tokens["de"] / sum(tokens.values()) == pytest.approx(0.4, abs=0.03)
    assert {(r.mix.topic, r.mix.tokens) for r in kept if r.doc_id < 5000} == {("law", 5), ("computing", 2)}
    assert {5000, 5001} <= {r.doc_id for r in kept} and kept[0]._cell is not None
    assert mixing.mixed_sample(docs.limit(0)).collect() == []
