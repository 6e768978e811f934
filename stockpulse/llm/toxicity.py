"""Toxic documents and the sentences that make them so, learnt from labels of whole documents.

A document is toxic if any of its sentences is (multiple-instance learning):
sentence probabilities are combined by noisy-or, and their weights are fitted so
that this combination agrees with the documents' labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import held_out, labelled_sample, read_table, split_words, stored

SENTENCE = re.compile(rb"[^.!?\n]+")
# Labelled documents that the words and their weights are learnt from.
TRAINING_DOCUMENTS = 20_000
# Likelihood ratio that a telling word needs; among a million words without meaning, one gets there by chance.
LEAST_SURPRISE = 25
TOXIC_FROM = 0.5


@dataclass
class SentenceModel:
    """Log-odds of a toxic sentence: ``bias`` and a weight for each word in it.

    Sentences without any of the words are harmless.
    """

    bias: float
    weights: dict[bytes, float]

    def sentences(self, text: bytes | None) -> list[tuple[int, int, float]]:
        """Start, end (bytes) and probability of the sentences with a known word."""
        if not text or self.weights.keys().isdisjoint(split_words(text)):
            return []
        out = []
        for sentence in SENTENCE.finditer(text):
            known = self.weights.keys() & set(split_words(sentence[0]))
            if known:
                odds = self.bias + sum(self.weights[word] for word in known)
                out.append((sentence.start(), sentence.end(), float(1 / (1 + np.exp(-odds)))))
        return out


def noisy_or(probabilities: list[float]) -> float:
    """Probability that at least one of independent events happens."""
    return float(1 - np.prod(1 - np.asarray(probabilities))) if probabilities else 0.0


def telling_words(labelled: DataFrame) -> dict[bytes, float]:
    """The words whose documents are toxic far more often than others (likelihood ratio).

    ``labelled`` has ``text``, ``label`` and ``weight``.  Equal texts count once, so
    that copies of one document don't make its words telling.
    """
    words = F.array_distinct(F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                     "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"))
    texts = labelled.groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("label").alias("label"), F.avg("weight").alias("weight"))
    toxic = F.col("label") * F.col("weight")
    share = texts.agg(F.sum(toxic) / F.sum("weight")).first()[0]
    if not share or share >= 1:
        return {}
    seen = texts.select(toxic.alias("toxic"), "weight", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum("weight").alias("n"), F.sum("toxic").alias("k")).where("word != ''")

    def part(count: Column, rate: float) -> Column:
        return F.when(count > 0, count * F.log(count / (F.col("n") * rate))).otherwise(0.0)

    surprise = 2 * (part(F.col("k"), share) + part(F.col("n") - F.col("k"), 1 - share))
    found = seen.where((F.col("k") > F.col("n") * share) & (surprise > LEAST_SURPRISE))
    return {r.word.encode(): 0.0 for r in found.select("word").orderBy("word").collect()}


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", documents: int = TRAINING_DOCUMENTS, steps: int = 400) -> SentenceModel:
    """Fit a model on about ``documents`` of ``docs`` (doc_id, text) with a 0/1 ``label`` in ``labels`` (doc_id, label).

    About as many toxic documents as others are drawn, so that rare toxic words
    are seen.  Null labels and texts are left out.  Without documents of both
    labels the model finds nothing.
    """
    rows = stored(labelled_sample(docs, labels, label, documents, even=True), "training")
    known = telling_words(rows)
    model = SentenceModel(-3.0, known)
    place = {word: i for i, word in enumerate(known)}

    @F.arrow_udf("array<array<int>>")
    def used(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[sorted(place[w] for w in place.keys() & set(split_words(value[a:b])))
                             for a, b, _ in model.sentences(value)] for value in texts.cast(pa.binary()).to_pylist()],
                           pa.list_(pa.list_(pa.int32())))

    bags = rows.select("label", "weight", used("text").alias("bags")).where(F.size("bags") > 0).orderBy("id").collect() if known else []
    if not bags:
        return SentenceModel(-3.0, {})
    y, weight = np.array([r.label for r in bags], float), np.array([r.weight for r in bags])
    sentence_of = np.repeat(np.arange(len(bags)), [len(r.bags) for r in bags])
    sentences = [s for r in bags for s in r.bags]
    at, word = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences]), np.concatenate(sentences).astype(int)
    w, mean, square = np.zeros(len(place) + 1), 0.0, 0.0
    w[-1] = model.bias
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(np.bincount(at, w[word], len(sentences)) + w[-1])))
        none = np.exp(np.bincount(sentence_of, np.log1p(-np.minimum(p, 1 - 1e-9)), len(bags)))
        # d log-likelihood / d log-odds of a sentence.
        slope = (weight * np.where(y == 1, none / np.maximum(1 - none, 1e-9), -1.0))[sentence_of] * p
        gradient = np.append(np.bincount(word, slope[at], len(place)), slope.sum()) - 0.1 * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        w += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel(float(w[-1]), {word: float(w[i]) for word, i in place.items()})


def with_toxicity(docs: DataFrame, model: SentenceModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct ``into``: the ``score`` of its text (0 to 1) and
    the places of its offending ``sentences`` (code points).

    Null and empty texts score 0.  A column named ``into`` is replaced.
    """
    @F.arrow_udf("score double, sentences array<struct<start long, end long>>")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores, places = [], []
            for value in texts.cast(pa.binary()):
                value = value.as_py()
                found = model.sentences(value)
                scores.append(noisy_or([p for _, _, p in found]))
                places.append([{"start": len(value[:a].decode()), "end": len(value[:b].decode())}
                               for a, b, p in found if p >= TOXIC_FROM])
            yield pa.StructArray.from_arrays(
                [pa.array(scores, pa.float64()), pa.array(places, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["score", "sentences"])

    return docs.withColumn(into, toxicity(F.col(text).cast("string")))


def train_on_labels(spark: SparkSession, data_dir: str) -> SentenceModel:
    """A model from the ``labels`` of the ``documents`` that are not held out."""
    labels = read_table(spark, data_dir, "labels")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return train(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, with its offending sentences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_toxicity(docs, train_on_labels(spark, data_dir))
    return found.select("doc_id", held_out().alias("held_out"), "toxicity.score",
                        (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxicity.sentences")
