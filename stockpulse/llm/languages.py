"""The languages of a document and their shares.

A text is cut into pieces, each written in one language.  Letter n-grams give
the likelihood of each piece in each language, expectation-maximisation the
shares of the languages, and a penalised likelihood decides how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import STRETCH, held_out, read_table

# Hash slots of letter n-grams, and bytes of a piece.
SLOTS = 1 << 15
PIECE = 48
UNKNOWN = "und"

# Everything but letters becomes a space; A-Z is lower-cased.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _slots(text: bytes) -> np.ndarray:
    """Hash slots of the three-byte runs of a text."""
    x = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    return ((x[:-2] * np.uint32(0x9E3779B1) ^ x[1:-1] * np.uint32(0x85EBCA6B) ^ x[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(17)).astype(np.intp)


def has_letter(text: bytes | None) -> bool:
    """Whether a text holds a letter of any script."""
    letters = (text or b"").translate(_LETTERS).replace(b" ", b"")
    wide = letters.translate(None, b"abcdefghijklmnopqrstuvwxyz")
    return len(wide) < len(letters) or any(map(str.isalpha, wide.decode("utf-8", "ignore")))


@dataclass
class LanguageModel:
    """``table[slot]`` has the log-probability of an n-gram in each of ``languages``."""

    languages: list[str]
    table: np.ndarray

    def pieces(self, text: bytes) -> np.ndarray:
        """Log-likelihood of each piece of a text in each language."""
        out = []
        for at in range(0, len(text), STRETCH):
            slots = _slots(text[at:at + STRETCH])
            out.append(np.add.reduceat(self.table[slots], np.arange(0, len(slots), PIECE), axis=0))
        return np.concatenate(out)

    def shares(self, text: bytes) -> dict[str, float]:
        """The languages of a text and their shares, largest first."""
        pieces = self.pieces(text)
        total, penalty = pieces.sum(axis=0), 2 + np.log(len(pieces)) / 2
        chosen, best = [int(total.argmax())], float(total.max())
        weights = np.ones(1)
        # No set of languages can explain a text better than the best one of each piece.
        while len(chosen) < len(self.languages) and pieces.max(axis=1).sum() - best > penalty:
            fits = [(*_mixture(pieces[:, [*chosen, i]]), i) for i in range(len(self.languages)) if i not in chosen]
            likelihood, shares, i = max(fits, key=lambda fit: fit[0])
            if likelihood - best <= penalty:
                break
            chosen, best, weights = [*chosen, i], likelihood, shares
        if len(chosen) == 1:  # how sure it is, which matters for short texts
            weights = 1 / np.exp(np.minimum(total - total.max(), 0)).sum(keepdims=True)
        return {self.languages[i]: float(w) for w, i in sorted(zip(weights, chosen), reverse=True)}


def _mixture(pieces: np.ndarray, rounds: int = 25) -> tuple[float, np.ndarray]:
    """Log-likelihood and shares of a mixture of all columns, by expectation-maximisation."""
    top = pieces.max(axis=1, keepdims=True)
    odds = np.exp(pieces - top)
    shares = np.full(pieces.shape[1], 1 / pieces.shape[1])
    for _ in range(rounds):
        part = odds * shares
        shares = (part / part.sum(axis=1, keepdims=True)).mean(axis=0)
    return float((np.log(odds @ shares) + top[:, 0]).sum()), shares


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the n-grams of each language over all of ``docs``.

    Rows without a text or a language are left out.  Only the counts, one per
    language and slot, reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, name in zip(batch["text"], batch["lang"].to_pylist()):
                value = value.as_py()
                slots = counts.setdefault(name, np.zeros(SLOTS, np.int64))
                for at in range(0, len(value), STRETCH):
                    slots += np.bincount(_slots(value[at:at + STRETCH]), minlength=SLOTS)
        for name, slots in counts.items():
            seen = np.flatnonzero(slots)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                              pa.array(slots[seen], pa.int64())], names=["lang", "slot", "n"])

    rows = docs.select(F.col(text).cast("string").cast("binary").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = counts.orderBy("lang", "slot").toArrow().to_pydict()
    languages = sorted(set(found["lang"]))
    table = np.full((SLOTS, len(languages)), 0.5)
    place = {name: i for i, name in enumerate(languages)}
    table[found["slot"], [place[name] for name in found["lang"]]] += found["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)))


def with_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``languages``, an array of the languages of its text (``lang``,
    ``share``), largest share first; empty if the text is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    @F.arrow_udf("array<struct<lang string, share double>>")
    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            out = []
            for value in texts.cast(pa.binary()):
                value = value.as_py()
                known = model.languages and has_letter(value)
                out.append([{"lang": k, "share": v} for k, v in model.shares(value).items()] if known else [])
            yield pa.array(out, kind)

    return docs.withColumn("languages", languages(F.col(text).cast("string")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document and its share, learnt from the rows not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = with_languages(docs.select("doc_id", "text"), train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"),
                        F.coalesce(F.get("languages", F.lit(0))["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
                        F.coalesce(F.get("languages", F.lit(0))["share"], F.lit(0.0)).alias("score"), "languages")
