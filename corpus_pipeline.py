"""From raw documents to a training mix, in stages that each start from the last one's files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import toxicity
from stockpulse.llm.common import read_table, ready_for_texts, stored
from stockpulse.llm.decontamination import benchmark_hits
from stockpulse.llm.mixing import mixed_sample
from stockpulse.llm.near_copies import one_of_each_group
from stockpulse.llm.personal_data import without_personal_data

# Column that a stage adds and drops again.
SCRATCH = "_stage_result"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are probably not toxic."""
    model = toxicity.train_on_labels(spark, data_dir)
    found = toxicity.with_toxicity(docs, model, into=SCRATCH)
    return found.where(F.col(f"{SCRATCH}.score") < toxicity.TOXIC_FROM).drop(SCRATCH)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word runs."""
    return one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item."""
    found = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"), into=SCRATCH)
    return found.where(F.col(f"{SCRATCH}.n_hit") == 0).drop(SCRATCH)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and lengths counted anew."""
    masked = without_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with balanced sources, languages and topics."""
    return mixed_sample(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix made from the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(ready_for_texts(spark), docs, data_dir), name.replace(" ", "-"))
    return docs
