"""Document quality from its lines: a linear-chain conditional random field calls
each line good or bad by its own and its neighbours' features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import held_out, labelled_sample, read_table

# Labelled documents the weights are fitted on, and how many lines they may have together.
TRAINING_DOCUMENTS = 6000
TRAINING_LINES = 200_000
# Lines that training looks at as one chain.
CHAIN = 32
GOOD_FROM = 0.3

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_WIDE = bytes(range(128, 256))
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"()-?")


def line_features(line: bytes) -> list[float]:
    """What a line looks like: shares of symbols, capitals and digits, how much it repeats itself, its words' length."""
    words = line.split()
    size = max(1, len(line))
    count = max(1, len(words))
    again = sum(a == b for a, b in zip(words, words[1:]))
    letters = size - len(line.translate(None, _UPPER + _LOWER + _WIDE))
    return [
        (size - len(line.translate(None, _SYMBOLS))) / size * 5,
        (size - len(line.translate(None, _UPPER))) / max(1, letters) * 2,
        (size - len(line.translate(None, b"0123456789"))) / size * 2,
        again / count * 2,
        1 - len(set(words)) / count,
        min(3.0, size / count / 8),
        min(count, 40) / 40,
        float(not words),
    ]


FEATURES = 8


def chain_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with those of the lines before and after it, and the lines' lengths."""
    lines = text.split(b"\n")
    own = np.array([line_features(line) for line in lines])
    around = np.zeros((len(lines) + 2, FEATURES))
    around[1:-1] = own
    return (np.hstack([own, around[:-2], around[2:], np.ones((len(lines), 1))]),
            np.array([len(line) for line in lines], float))


@dataclass
class LineModel:
    """``weights`` for a good line by its features, ``stay`` for two neighbours alike.

    ``slope`` and ``offset`` turn the share of good lines into the odds of a good document.
    """

    weights: np.ndarray
    stay: float
    slope: float = 1.0
    offset: float = 0.0

    def good_lines(self, features: np.ndarray) -> np.ndarray:
        """Marginal probability of each line to be good, by the forward-backward algorithm."""
        return _marginals((features @ self.weights)[None, :], self.stay, np.ones((1, len(features))))[0]

    def share(self, text: bytes | None) -> float:
        """Share of a text, by length, that stands in good lines; 0 if there is none."""
        if not text or not text.strip():
            return 0.0
        features, size = chain_features(text)
        return float(self.good_lines(features) @ size / size.sum())

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-(self.slope * self.share(text) + self.offset))))


def _passes(odds: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds that reach each line from those before and from those after it."""
    def step(message: np.ndarray) -> np.ndarray:
        return np.logaddexp(stay + message, 0) - np.logaddexp(stay, message)

    before, after = np.zeros_like(odds), np.zeros_like(odds)
    for t in range(1, odds.shape[1]):
        before[:, t] = step(before[:, t - 1] + odds[:, t - 1])
        after[:, -t - 1] = step(after[:, -t] + odds[:, -t])
    return before, after


def _marginals(odds: np.ndarray, stay: float, there: np.ndarray) -> np.ndarray:
    before, after = _passes(odds * there, stay)
    return 1 / (1 + np.exp(-(odds + before + after)))


def _fit(chains: np.ndarray, there: np.ndarray, good: np.ndarray, part: np.ndarray, steps: int = 250) -> tuple[np.ndarray, float]:
    """Weights that make the labels of the lines likely; ``chains`` has chains, lines, features.

    Each chain is a ``part`` of its document, whose label is ``good``.
    """
    w, stay = np.zeros(chains.shape[2]), 0.5
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    pairs = (there[:, 1:] * there[:, :-1]).astype(bool)
    lines = there.sum()
    # Bad documents are rarer; both labels weigh the same.
    share = float(good @ part / part.sum())
    weight = part * np.where(good == 1, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3))
    for step in range(1, steps + 1):
        odds = chains @ w * there
        before, after = _passes(odds, stay)
        p = 1 / (1 + np.exp(-(odds + before + after)))
        # Chance that two neighbouring lines are alike.
        left, right = (odds + before)[:, :-1], (odds + after)[:, 1:]
        alike = 1 / (1 + np.exp(np.logaddexp(left, right) - stay - np.logaddexp(0, left + right)))
        gradient = np.append(np.einsum("dt,dtf->f", weight[:, None] * there * (good[:, None] - p), chains),
                             (weight[:, None] * pairs * (1 - alike)).sum()) / lines - 0.001 * np.append(w, stay)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        w, stay = w + move[:-1], min(2.0, stay + move[-1])
    return w, float(stay)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", documents: int = TRAINING_DOCUMENTS,
          lines: int = TRAINING_LINES) -> LineModel:
    """Fit a model on about ``documents`` of ``docs`` (doc_id, text) with a 0/1 ``label`` in ``labels`` (doc_id, label).

    Each line is first taken to be as good as its document; what good and bad
    documents share gets odds in between.  Documents are used whole, and only as
    many as have ``lines`` lines together.  Rows without text or label are left out.
    """
    rows = labelled_sample(docs, labels, label, documents).where("trim(text) != ''")
    size = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    # No more rows than are drawn.
    sizes = rows.select("id", size.alias("lines")).orderBy(F.xxhash64("id"), "id").toArrow()
    wanted = sizes["id"].to_numpy()[np.cumsum(sizes["lines"].to_numpy()) <= lines]
    if not len(wanted):
        return LineModel(np.zeros(3 * FEATURES + 1), 0.0, slope=0.0)
    chosen = docs.sparkSession.createDataFrame(pa.table({"id": wanted}))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.cast(pa.binary()).to_pylist():
            both, size = chain_features(value)
            out.append(np.hstack([both, size[:, None]]).ravel())
        return pa.array(out, pa.list_(pa.float64()))

    found = rows.join(F.broadcast(chosen), "id").select("id", "label", features("text").alias("lines")).toArrow().sort_by("id")
    good = found["label"].to_numpy().astype(float)
    pieces, doc = [], []
    for i, x in enumerate(found["lines"].combine_chunks()):
        x = np.asarray(x.values.to_numpy()).reshape(-1, 3 * FEATURES + 2)
        pieces += [x[at:at + CHAIN] for at in range(0, len(x), CHAIN)]
        doc += [i] * -(-len(x) // CHAIN)
    doc = np.array(doc)
    chains, there = np.zeros((len(pieces), CHAIN, 3 * FEATURES + 1)), np.zeros((len(pieces), CHAIN))
    size = np.zeros((len(pieces), CHAIN))
    for i, x in enumerate(pieces):
        chains[i, :len(x)], there[i, :len(x)], size[i, :len(x)] = x[:, :-1], 1, x[:, -1]
    weights, stay = _fit(chains, there, good[doc], 1 / np.bincount(doc)[doc])
    share = (np.bincount(doc, (_marginals(chains @ weights, stay, there) * size).sum(axis=1))
             / np.maximum(1, np.bincount(doc, size.sum(axis=1))))
    slope, offset = 1.0, 0.0
    for _ in range(50):  # logistic regression on one feature, by Newton's method
        p = 1 / (1 + np.exp(-(slope * share + offset)))
        x = np.stack([share, np.ones_like(share)])
        curve = (x * p * (1 - p)) @ x.T + np.diag([0.01, 0.01])
        slope, offset = np.array([slope, offset]) + np.linalg.solve(curve, x @ (good - p) - 0.01 * np.array([slope, offset]))
    return LineModel(weights, stay, float(slope), float(offset))


def with_quality(docs: DataFrame, model: LineModel, text: str = "text") -> DataFrame:
    """``docs`` with ``quality``, the probability (0 to 1) that its text is a good one.

    Null, empty and blank texts have no good line and get the lowest score.
    """
    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(value.as_py()) for value in texts.cast(pa.binary())], pa.float64())

    return docs.withColumn("quality", quality(F.col(text).cast("string")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, learnt from the ``labels`` of those not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return with_quality(docs, model).select("doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
                                            (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted"))
