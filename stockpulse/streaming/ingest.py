"""Streaming ingest of invoice lines and stock documents.

Each micro-batch is merged into date-partitioned keyed tables, rewriting
only the months it touches (see :func:`stockpulse.sources.tables.upsert_partitions`),
with the same per-key rule as the batch jobs: the earliest captured line per sales key, the greatest document id per
inventory key.  Both rules are associative, so the final tables do not
depend on how the stream is cut into batches.  Lateness is a property of
each line (captured more than 30 days after its invoice time), not of the
batch, for the same reason; late lines are counted per event date.

Progress lives in the checkpoint folder; a restarted query re-runs its last
unfinished batch, whose merge gives the same partitions again, so rows are
neither lost nor repeated.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions.dates import invoice_time
from stockpulse.operators import inventory, rates, sales
from stockpulse.schemas import INVENTORY_KEY, INVENTORY_SCHEMA, RAW_SCHEMAS, SALES_KEY, SALES_SCHEMA
from stockpulse.session import configure, shared_dir
from stockpulse.sources import tables
from stockpulse.sources.raw import read_raw, table_path

LATE_AFTER_DAYS = 30
# Stored stream tables keep the field that orders rows across batches.
SALES_STORED = T.StructType(SALES_SCHEMA.fields + [T.StructField("captured_at", T.TimestampType())])
INVENTORY_STORED = T.StructType(INVENTORY_SCHEMA.fields + [T.StructField("_id", T.StringType())])
CAPTURE_SCHEMA = "captured_at timestamp"
LATE_SCHEMA = "date date, batch_id bigint, late_lines bigint"
DAILY_SCHEMA = "product_id string, date date, units bigint"


def stream_source(data_dir: str, name: str) -> str:
    """Path pattern the file stream watches: the table's file, or its folder
    of part files (a file stream needs a pattern or a folder, not a file)."""
    return table_path(data_dir, name) + "*"


def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """Folder of one streaming job's tables and checkpoint, per source."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/streams/{tables.LAYOUT}/{name}-{tag}"


def is_late() -> F.Column:
    return F.col("captured_at") > F.col("event_ts") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")


def timed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its invoice time ``event_ts``, null where the text cannot be read.

    Spark moves no filter on a column before the explode that makes it, so each date text is read once, not once per condition.
    """
    return lines.select("*", F.explode(F.array(invoice_time("fecha"))).alias("event_ts"))


def lines_per_day(lines: DataFrame) -> DataFrame:
    """Per event date, the late lines and the priced lines that are on time."""
    return (timed_lines(lines).groupBy(F.to_date("event_ts").alias("date"))
            .agg(F.count_if(is_late()).alias("late_lines"), F.count_if(~is_late() & sales.positive("precio")).alias("on_time_lines"))
            .where(F.col("date").isNotNull()))


def eligible_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines with a readable date that are not late, late-line counts per date)."""
    parsed = timed_lines(lines).where(F.col("event_ts").isNotNull())
    on_time = parsed.where(~is_late()).withColumn("date", F.to_date("event_ts"))
    return on_time, lines_per_day(lines).where("late_lines > 0").select("date", "late_lines")


def clean_stream_lines(lines: DataFrame, products: DataFrame, day_rates: DataFrame) -> DataFrame:
    """On-time lines as keyed candidates (still carrying captured_at)."""
    on_time, _ = eligible_lines(lines.where(sales.positive("precio")))
    return sales.normalise_parsed(on_time, products, day_rates)


def run_sales_stream(spark: SparkSession, data_dir: str, rates_as_of=dt.date(2026, 1, 10),
                     max_files_per_trigger: int | None = None) -> str:
    """Run the invoice stream to the end of the available files; returns its root."""
    configure(spark)
    source = stream_source(data_dir, "invoice_lines")
    root = stream_root(spark, "sales", f"{source} {rates_as_of}")
    products = read_raw(spark, data_dir, "product_catalog")
    day_rates = rates.rates_clean(read_raw(spark, data_dir, "rates_history"),
                                  read_raw(spark, data_dir, "rates_extracted"), rates_as_of)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        days = lines_per_day(batch).repartition(1).persist()  # one row a day: one small file a month
        months = {r[0].isoformat() for r in days.where("on_time_lines > 0").select(F.trunc("date", "month")).distinct().collect()}
        tables.upsert_partitions(
            s, f"{root}/sales", clean_stream_lines(batch, products, day_rates), SALES_STORED, SALES_KEY, months=months,
            merge=lambda existing, new: sales.one_row_per_key(existing.unionByName(new), keep_capture=True))
        # late counts are kept per (date, batch): a retried batch replaces its own rows
        late = days.where("late_lines > 0").select("date", F.lit(batch_id).cast("bigint").alias("batch_id"), "late_lines")
        tables.upsert_partitions(s, f"{root}/late", late, _schema(s, LATE_SCHEMA), ["date", "batch_id"])
        # months whose sales changed: recount their days from the stored sales rows
        fresh = (tables.read_partitioned(s, f"{root}/sales", SALES_STORED, months)
                 .groupBy("product_id", "date").agg(F.sum("quantity").cast("bigint").alias("units")))
        tables.upsert_partitions(s, f"{root}/daily", fresh, _schema(s, DAILY_SCHEMA), ["product_id", "date"], months=months,
                                 merge=lambda existing, new: new)
        days.unpersist()

    reader = spark.readStream.schema(RAW_SCHEMAS["invoice_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return root


def closed_days(lines: DataFrame, products: DataFrame, day_rates: DataFrame, open_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Units per product and day of a stream of invoice lines, given out once, when the day is closed.

    A day closes when a sale dated ``open_days`` days after its end has arrived; lines
    for closed days are dropped.  Until then Spark's state store holds the first
    captured line of each sales key, so repeats and corrections don't count twice.
    """
    dated = lines.where(sales.positive("precio")).withColumn("date", F.to_date(invoice_time("fecha")))
    # A mistyped date ahead of its capture would close days that are still open.
    dated = dated.where(F.col("date") <= F.date_add(F.to_date("captured_at"), 1))
    clean = sales.normalise_parsed(dated, products, day_rates).withColumn("day", F.col("date").cast("timestamp"))
    clean = clean.withWatermark("day", f"{open_days} days")
    first = F.min(F.struct("captured_at", "quantity")).alias("line")
    kept = clean.groupBy(F.window("day", "1 day").alias("w"), "folio", "product_id", "client_id").agg(first)
    units = kept.groupBy(F.window(F.window_time("w"), "1 day").alias("w"), "product_id").agg(F.sum("line.quantity").alias("units"))
    return units.select("product_id", F.to_date("w.start").alias("date"), F.col("units").cast("bigint").alias("units"))


def run_closed_days(spark: SparkSession, data_dir: str, rates_as_of=dt.date(2026, 1, 10),
                    max_files_per_trigger: int | None = None) -> str:
    """Write the days that close while streaming the available invoice lines; returns the folder of the job.

    The file sink notes which files belong to which batch, so a restart after a
    stop writes no day twice.
    """
    configure(spark)
    source = stream_source(data_dir, "invoice_lines")
    root = stream_root(spark, "closed", f"{source} {rates_as_of}")
    day_rates = rates.rates_clean(read_raw(spark, data_dir, "rates_history"), read_raw(spark, data_dir, "rates_extracted"), rates_as_of)
    reader = spark.readStream.schema(RAW_SCHEMAS["invoice_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    days = closed_days(reader.parquet(source), read_raw(spark, data_dir, "product_catalog"), day_rates)
    query = (days.writeStream.format("parquet").option("path", f"{root}/days").option("checkpointLocation", f"{root}/_checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return root


def closed_days_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_schema(spark, DAILY_SCHEMA)).parquet(f"{root}/days")


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def run_inventory_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> str:
    configure(spark)
    source = stream_source(data_dir, "existence_history")
    root = stream_root(spark, "inventory", source)
    storages = read_raw(spark, data_dir, "storage_catalog")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        docs = inventory.with_capture_date(batch).where(F.col("date").isNotNull())
        entries = inventory.unfold(docs, storages).select("product_id", "date", "stock", "storage_id", "_id")

        def greatest_id(existing: DataFrame, new: DataFrame) -> DataFrame:
            best = existing.unionByName(new).groupBy(*INVENTORY_KEY).agg(F.max(F.struct("_id", "stock")).alias("_b"))
            return best.select("product_id", "date", F.col("_b.stock").alias("stock"), "storage_id",
                               F.col("_b._id").alias("_id"))

        tables.upsert_partitions(s, f"{root}/inventory", entries, INVENTORY_STORED, INVENTORY_KEY, merge=greatest_id)

    reader = spark.readStream.schema(RAW_SCHEMAS["existence_history"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return root


def stream_sales_table(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_partitioned(spark, f"{root}/sales", SALES_STORED).select(*SALES_SCHEMA.fieldNames())


def stream_daily_table(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_partitioned(spark, f"{root}/daily", _schema(spark, DAILY_SCHEMA))


def stream_late_table(spark: SparkSession, root: str) -> DataFrame:
    per_batch = tables.read_partitioned(spark, f"{root}/late", _schema(spark, LATE_SCHEMA))
    return per_batch.groupBy(F.col("date").alias("event_date")).agg(F.sum("late_lines").cast("bigint").alias("late_lines"))


def stream_inventory_table(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_partitioned(spark, f"{root}/inventory", INVENTORY_STORED).select(
        "product_id", "date", "stock", "storage_id")
