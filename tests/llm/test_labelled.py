"""Learnt labels on held-out rows, mixing and preference texts."""

import random

from pyspark.sql import functions as F

from stockpulse.llm import languages, mixing, preferences, quality, toxicity
from stockpulse.llm.common import held_out, labelled_sample

EMPTY = [(None, None), (None, ""), (None, " \n\n"), (None, "🙂 123")]


def accuracy(scores, labels, column):
    rows = scores.where("held_out").join(labels, "doc_id").where(f"{column} is not null").collect()
    return sum(r.predicted == r[column] for r in rows) / len(rows)


def test_toxicity_and_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    assert accuracy(toxicity.toxicity_scores(spark, sf001), labels, "toxic") >= 0.95
    assert accuracy(quality.quality_scores(spark, sf001), labels, "quality") >= 0.95


def test_main_language_of_held_out_documents(spark, sf001):
    found = languages.document_languages(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_a_text_in_two_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars > 3000")
    model = languages.train(docs)
    german, spanish = (docs.where(f"lang = '{lang}'").orderBy("doc_id").first().text.encode()[:3000] for lang in ("de", "es"))
    shares = model.shares(german + german + spanish)
    assert list(shares)[:2] == ["de", "es"] and 0.5 < shares["de"] < 0.8


def test_texts_without_content(spark, sf0001):
    docs = spark.createDataFrame(EMPTY, "doc_id long, text string")
    toxic = toxicity.with_toxicity(docs, toxicity.SentenceModel(-1.0, {b"bad": 4.0})).collect()
    assert [r.toxicity.score for r in toxic] == [0.0] * 4
    model = languages.train(spark.read.parquet(f"{sf0001}/documents.parquet"))
    assert [r.languages for r in languages.with_languages(docs, model).collect()] == [[]] * 4
    none = spark.createDataFrame([], "doc_id long, text string, toxic int, quality int, lang string")
    assert toxicity.train(none, none).weights == {} and languages.train(none).languages == []
    assert len({r.quality for r in quality.with_quality(docs, quality.train(none, none)).collect()}) == 1


def test_a_sample_of_labelled_documents(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "if(id = 7, null, 'text') as text")
    labels = spark.range(4000).selectExpr("id as doc_id", "if(id % 100 = 3, null, cast(id % 20 = 0 as int)) as toxic")
    even = {r.label: r for r in labelled_sample(docs, labels, "toxic", 1000, even=True).groupBy("label").agg(
        F.count("*").alias("n"), F.sum("weight").alias("all")).collect()}
    assert even[1].n == 200 and even[1]["all"] == 200  # all there are
    assert 700 < even[0].n < 900 and 3300 < even[0]["all"] < 4300
    assert labelled_sample(docs, labels, "toxic", 9999).count() == 3959


def test_offending_sentences_are_located(spark):
    docs = spark.createDataFrame([(1, "Ä kind line. You are bad, bad! Bye")], "doc_id long, text string")
    r = toxicity.with_toxicity(docs, toxicity.SentenceModel(-1.0, {b"bad": 4.0})).first()
    assert [r.text[s.start:s.end] for s in r.toxicity.sentences] == [" You are bad, bad"]


def test_held_out_rows_follow_the_checksum(spark):
    import zlib
    rows = spark.range(200).select(F.col("id").alias("doc_id")).select("doc_id", held_out().alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


def test_a_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "word " * rng.randint(5, 60), rng.choice("aaaaaab") if i % 50 else None, rng.choice(["x", "x", "y"]), 1) for i in range(6000)]
    docs = spark.createDataFrame(rows + [(7000, None, "a", "x", 1)], "doc_id long, text string, source string, lang string, tokens int")
    powers = {"source": 0.5, "lang": 1.0}
    got = mixing.mixed_sample(docs, powers=powers, kept=0.4)
    assert got.columns == [*docs.columns, "mix"] and got.where("doc_id = 7000").count() == 1
    all_, taken = ({r[0]: r[1] for r in d.groupBy("source").agg(F.sum(F.length("text"))).collect()} for d in (docs, got))
    wanted = {k: (v / sum(all_.values())) ** 0.5 for k, v in all_.items()}
    # No source can give more than it has.
    for k in all_:
        share = min(wanted[k] / sum(wanted.values()) * 0.4 * sum(all_.values()), all_[k])
        assert abs(taken[k] - share) < 0.15 * share, (k, taken[k], share)
    assert mixing.mixed_sample(docs.limit(0)).count() == 0


def test_preference_texts(spark):
    # Made-up conversations.
    system, ask = ("system", "Be brief."), ("user", "Hï?")
    rows = [(1, [system, ask, ("assistant", "Yes")], [system, ask, ("assistant", "No"), ask]), (2, [ask], [ask]), (3, None, [("assistant", None)])]
    df = spark.createDataFrame(rows, "id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    one, two, three = preferences.format_preferences(df).orderBy("id").collect()
    assert one.prompt == "<|system|>\nBe brief.<|end|>\n<|user|>\nHï?<|end|>\n" and one.shared_turns == 2
    assert one.chosen == "<|assistant|>\nYes<|end|>\n"
    assert [one.chosen[s.start:s.end] for s in one.chosen_mask] == ["Yes<|end|>\n"]
    assert [one.rejected[s.start:s.end] for s in one.rejected_mask] == ["No<|end|>\n"]
    assert two.shared_turns == 1 and two.chosen == two.rejected == ""
    assert three.prompt == three.chosen == "" and three.rejected == "<|assistant|>\n<|end|>\n"
