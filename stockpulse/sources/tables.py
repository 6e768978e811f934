"""Keyed tables kept as numbered versions in a shared folder.

A small table is written whole, as ``<root>/v=<n>``; a version of a
month-partitioned table holds the months that changed.  A version counts once
it is complete and is never changed after that, so readers, retries and stopped
runs don't disturb each other.  Versions that newer ones replace can be deleted
by whoever runs the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Storage layout of the keyed tables; folders of another layout are never mixed in.
LAYOUT = "layout-5"


def version_path(root: str, version: int | str) -> str:
    return f"{root.rstrip('/')}/v={version}"


def read_version(spark: SparkSession, root: str, version: int, schema) -> DataFrame:
    """Rows of one version; an empty frame when it was never written."""
    if version < 0:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(version_path(root, version))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, on any file system Spark can reach."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest version number that was written to its end, with rows or without."""
    complete = [int(path.split("/v=")[-1].split("/")[0]) for path in _matches(spark, version_path(root, "*") + "/_SUCCESS")]
    return max(complete, default=None)


def next_version(spark: SparkSession, root: str) -> int:
    """A version number that no run has begun to write."""
    return max((int(path.rsplit("/v=", 1)[1]) for path in _matches(spark, version_path(root, "*"))), default=-1) + 1


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    v = latest_version(spark, root)
    return spark.createDataFrame([], schema) if v is None else read_version(spark, root, v, schema)


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write a new version; one that exists is never overwritten."""
    df.write.parquet(version_path(root, version))


def upsert(existing: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """``existing`` with the rows of ``new`` replacing those of equal key
    (nulls equal).  The new rows must already be one per key; a table whose
    every column is a key has nothing to update and is refused."""
    if set(keys) >= set(new.columns):
        raise ValueError("an upsert needs at least one column outside the key")
    cond = None
    for k in keys:
        c = existing[k].eqNullSafe(new[k])
        cond = c if cond is None else cond & c
    kept = existing.join(new.select(*keys), cond, "left_anti")
    return kept.unionByName(new)


PART = "part_month"


def _months(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder that holds the current rows of each month (``YYYY-MM-DD``) of a partitioned table."""
    complete = {path.rsplit("/", 1)[0] for path in _matches(spark, version_path(root, "*") + "/_SUCCESS")}
    newest: dict[str, tuple[int, str]] = {}
    for path in _matches(spark, version_path(root, "*") + f"/{PART}=*"):
        version, month = path.rsplit(f"/{PART}=", 1)
        if version in complete:
            newest[month] = max(newest.get(month, (-1, "")), (int(version.rsplit("=", 1)[1]), path))
    return {month: path for month, (_, path) in newest.items()}


def _read_folders(spark: SparkSession, folders: list[str], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_partitioned(spark: SparkSession, root: str, schema, months: set[str] | None = None) -> DataFrame:
    """A month-partitioned table, or some ``months`` (``YYYY-MM-01``) of it; an empty frame when they were never written."""
    return _read_folders(spark, [path for month, path in _months(spark, root).items() if months is None or month in months], schema)


def upsert_partitions(spark: SparkSession, root: str, new: DataFrame, schema, keys: list[str], merge=None,
                      date_col: str = "date", months: set[str] | None = None) -> None:
    """Merge ``new`` into the table at ``root``, writing only the months it touches.

    The rows of those months are merged with ``merge(existing, new)`` (default:
    new rows replace rows of equal key) into a new version, which holds these
    months only; of each month the newest complete version counts.  Nothing is
    overwritten or removed, so a stopped run leaves the table as it was, and
    running the step again gives the same rows.

    A caller that knows which ``months`` (``YYYY-MM-01``) the new rows can lie in
    saves working out ``new`` once more to find them.
    """
    new = new.select(*schema.fieldNames())
    touched = months if months is not None else {
        r[0].isoformat() for r in new.select(F.trunc(date_col, "month")).distinct().collect()}
    if not touched:
        return
    existing = read_partitioned(spark, root, schema, touched)
    merged = merge(existing, new) if merge is not None else upsert(existing, new, keys)
    (merged.select(*schema.fieldNames()).withColumn(PART, F.trunc(date_col, "month"))
     .write.partitionBy(PART).parquet(version_path(root, next_version(spark, root))))
