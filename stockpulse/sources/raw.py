"""Scans of the raw tables with their explicit schemas.

``data_dir`` holds one Parquet dataset per raw table (``<name>.parquet``).
Files or folders work the same; Spark lists them and splits them by
``spark.sql.files.maxPartitionBytes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from stockpulse.schemas import BACKUP_SCHEMAS, RAW_SCHEMAS
from stockpulse.session import configure


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read raw table ``name`` with its documented schema (no inference).

    With ``missing_ok`` a table that does not exist yet reads as an empty
    frame of the same schema (first runs of incremental jobs).
    """
    configure(spark)
    try:
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))
    except AnalysisException:
        if missing_ok:
            return empty(spark, RAW_SCHEMAS[name])
        raise


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files, for schema checks."""
    return spark.read.parquet(table_path(data_dir, name))


def read_backup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the earlier system's backup in a data folder."""
    configure(spark)
    return read_files(spark, table_path(data_dir, name), BACKUP_SCHEMAS[name])


def read_files(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a file set by its suffix: ``.json`` (one record per line),
    ``.parquet`` or ``.csv`` (``;`` separated with a header)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if path.endswith(".json"):
        return reader.json(path)
    if path.endswith(".csv"):
        return reader.option("sep", ";").option("header", True).csv(path)
    return reader.parquet(path)


def empty(spark: SparkSession, schema) -> DataFrame:
    """A typed empty frame, for a missing optional input."""
    return spark.createDataFrame([], schema)


CORRUPT = "_corrupt_record"


def read_documents(spark: SparkSession, path: str, schema) -> tuple[DataFrame, DataFrame]:
    """Read JSON documents (one per line) with ``schema``: returns the
    readable documents and a quarantine of the malformed lines (raw text in
    ``_corrupt_record``), so one bad line never stops a load."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    docs = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).json(path))
    docs = docs.cache()
    good = docs.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = docs.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return good, bad


def read_series_dataset(spark: SparkSession, path: str, branch: str | None = None, product_id: str | None = None,
                        dates=None) -> DataFrame:
    """Read the exported per-series dataset: the branch filter prunes
    partition folders, the product filter row groups, and a date list is
    applied as a semi join with a small table of dates."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(path)
    if branch is not None:
        df = df.where(F.col("branch") == branch)
    if product_id is not None:
        df = df.where(F.col("product_id") == product_id)
    if dates is not None:
        picked = spark.createDataFrame([(d,) for d in dates], "date date")
        df = df.join(F.broadcast(picked), "date", "left_semi")
    return df
