"""Figures of filter chains equal those of taking each document through each order."""

from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from stockpulse.llm.filter_audit import audit, text_filters


def test_every_order_equals_a_walk_through_the_chain(spark):
    texts = ["short", "long enough", None, "", "long enough, odd", "short!"]
    rows = [(i, texts[i * i % 7 % 6], [None, "web", "books"][i % 3 if i % 4 else 1], i) for i in range(60)]
    labels = [(i, i % 2, None if i % 5 else 1) for i in range(0, 60, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part long")
    text = F.coalesce("text", F.lit(""))
    found = audit(docs, {"S": F.length(text) < 8, "P": text.rlike("[,!]")}, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), copies="C")
    seen, marked, known = set(), [], {i: (q == 1, t == 1) for i, q, t in labels}
    for i, text, source, _ in rows:
        text = text or ""
        fails = {letter for letter, failed in zip("SPC", [len(text) < 8, "," in text or "!" in text, text in seen]) if failed}
        seen.add(text)
        marked.append((source or "", fails, *known.get(i, (False, False))))
    expected, total = {}, Counter()
    for order in permutations("SPC"):
        for part, fails, good, toxic in marked:
            gone = min((order.index(letter) for letter in fails), default=9)
            for step, letter in enumerate(order):
                here = gone == step
                figures = expected.setdefault((part, "".join(order), step + 1), Counter())
                figures.update(kept=gone > step, removed=here, redundant=letter in fails and gone < step, unique_fails=fails == {letter},
                               good_lost=here and good, toxic_lost=here and toxic)
                total[part, letter] += here
    result = {(r.part, r.filter_order, r.step): r for r in found.collect()}
    assert set(result) == set(expected)
    for (part, order, step), row in result.items():
        assert row.shapley == total[part, order[step - 1]]
        assert all(row[name] == figure for name, figure in expected[part, order, step].items())


def test_text_filters(spark):
    words = " ".join(f"w{i}" for i in range(60))
    texts = ["w " * 49, "w\tw " * 25, words, words + " A" * 20, words + "$", None, "ABC"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = df.select("i", *[failed.alias(letter) for letter, failed in text_filters().items()]).orderBy("i").collect()
    assert ["".join(letter for letter in "ABCD" if r[letter]) for r in found] == ["AB", "B", "", "C", "D", "A", "AC"]


def test_no_documents_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit(docs, text_filters(), spark.createDataFrame([], "doc_id long, quality int, toxic int"), copies="E").collect() == []
