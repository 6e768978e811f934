"""Reading tables, cutting lineage and splitting text: what the text operators share."""

from __future__ import annotations

import re
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.session import configure, shared_dir

# Rows per Arrow batch.  Texts can be long, so batches are kept short.
TEXTS_PER_BATCH = 1000

# Bytes of a text that are worked on at once.
STRETCH = 1 << 20

_BLANK = re.compile(rb"[\x09-\x0D\x20]")
# Maps every byte that is no ASCII letter, digit or part of a wider character
# to a space, and A-Z to a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def ready_for_texts(spark: SparkSession) -> SparkSession:
    """The session, set to hand few texts at a time to Python."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return ready_for_texts(spark).read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps start from the files, so a lost executor costs no earlier
    work and nothing is computed twice.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stockpulse-llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters (UTF-8)."""
    return text.translate(_WORD_BYTES).split() if text else []


def word_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, in code points, of each word of :func:`split_words`."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[0], np.frombuffer(text.translate(_WORD_BYTES), np.uint8) != 32, [0]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(inside))
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return points[edges[::2]], points[edges[1::2]]


def blank_word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word between ASCII blanks, A-Z lower-cased (UTF-8)."""
    out = [np.empty(0, np.uint64)]
    at = 0
    while text and at < len(text):
        # Long texts are worked off in stretches that end at a blank.
        cut = _BLANK.search(text, at + STRETCH)
        end = cut.end() if cut else len(text)
        raw = np.frombuffer(text[at:end].lower(), np.uint8)
        inside = (raw > 32) | (raw < 9) | ((raw > 13) & (raw < 32))
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        edges = np.concatenate([[0] * bool(inside[0]), edges, [len(raw)] * bool(inside[-1])]).astype(np.int64)
        size = edges[1::2] - edges[::2]
        if len(size):
            first = np.cumsum(size) - size
            place = np.arange(first[-1] + size[-1]) - np.repeat(first, size)
            powers = np.cumprod(np.full(int(size.max()), 0x9E3779B97F4A7C15, np.uint64))
            out.append(np.add.reduceat((raw[inside].astype(np.uint64) + np.uint64(1)) * powers[place], first))
        at = end
    return np.concatenate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, even: bool = False,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``text`` and ``label`` (0 or 1) of about ``rows`` labelled documents, all if there are no more.

    They are chosen by a hash of their ids, with ``even`` about as many of each
    label; ``weight`` says how many documents each one stands for.  Only the chosen
    ids are sent around, no text.  Rows without id, text or label are left out.
    """
    known = labels.select(F.col(doc_id).alias("id"), (F.col(label) > 0).cast("int").alias("label")).dropna().groupBy("id").agg(F.max("label").alias("label"))
    counts = dict(known.groupBy("label").count().collect())
    wanted = {value: rows / len(counts) if even else rows * n / sum(counts.values()) for value, n in counts.items()}
    # What one label has too few of goes to the other.
    spare = sum(max(0.0, wanted[value] - n) for value, n in counts.items())
    share = {value: min(1.0, (wanted[value] + spare * (wanted[value] < n)) / n) for value, n in counts.items()}
    of_label = F.when(F.col("label") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0))
    drawn = known.withColumn("weight", 1 / of_label).where(F.pmod(F.xxhash64("id", F.lit("drawn")), F.lit(1 << 40)) < of_label * float(1 << 40))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).where("text is not null")
    return texts.join(F.broadcast(drawn), "id")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is kept from training: crc32 of its id as text, modulo ``folds``, is 0.

    A null id counts as an empty text, which makes it held out.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == 0
