"""Structured Streaming jobs over the hourly feed.

The feed lands as Parquet files in arrival order. Every job:

* reads the folder as a stream (``maxFilesPerTrigger`` bounds a micro-batch);
* drops redelivered records by comparing each micro-batch with the record ids that
  earlier ones landed on the same arrival days. Copies of a record are identical, arrival
  time included, so only those days are read. A record seen for the first time is kept
  however late its file is read;
* keeps its progress and state in a checkpoint folder, so a stopped job resumes
  where it left off;
* writes each micro-batch's output under ``batch=<id>`` with overwrite, so a batch
  that is replayed after a failure replaces its own files: exactly once.

Lateness rules are explicit filters on arrival time, so the result does not
depend on how the files happen to be cut into micro-batches. Dropped late
records are written aside and counted, never silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewcast.operators import feed as FD

FEED_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("project", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("access", T.StringType()),
        T.StructField("agent", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("views", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

#: Files in one micro-batch, at most.
FILES_PER_BATCH = 64


def read_feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The landing folder as a stream, oldest files first."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def landed_before(batch: DataFrame, batch_id: int, landed_dir: str) -> DataFrame | None:
    """``(arrival_day, rec_id)`` of the records that earlier micro-batches landed on this one's arrival days.

    ``landed_dir`` holds the earlier batches under ``batch=<id>``, in order of ``arrival_day`` within each file, so that
    only the parts of files with the batch's own days are read.
    """
    if batch_id == 0:
        return None
    first, last = batch.agg(F.min(F.to_date("loaded_at")), F.max(F.to_date("loaded_at"))).first()
    landed = batch.sparkSession.read.schema("rec_id long, batch long, arrival_day date").parquet(landed_dir)
    landed = landed.filter((F.col("batch") < batch_id) & F.col("arrival_day").between(F.lit(first), F.lit(last)))
    return landed.select("arrival_day", "rec_id")


def first_deliveries(rows: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Each record of ``rows`` once, unless it is among those ``landed`` before; ``rows`` has its ``arrival_day``."""
    # Copies are equal, so numbering them is enough; an aggregation would carry every column as a running value.
    copy = F.row_number().over(Window.partitionBy("rec_id").orderBy("rec_id"))
    rows = rows.withColumn("copy", copy).filter("copy = 1").drop("copy")
    return rows if landed is None else rows.join(landed, ["arrival_day", "rec_id"], "left_anti")


def with_arrival_day(batch: DataFrame) -> DataFrame:
    return batch.withColumn("arrival_day", F.to_date("loaded_at"))


def _land(records: DataFrame, landed_dir: str, batch_id: int) -> None:
    records.sortWithinPartitions("arrival_day").write.mode("overwrite").parquet(f"{landed_dir}/batch={batch_id}")


def _run(writer, interval: str | None = None):
    """Runs until every landed file is processed, or, with ``interval``, starts a
    continuous query on that processing-time trigger and returns it."""
    if interval is not None:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


def run_dedupe(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    interval: str | None = None,
):
    """Lands every record exactly once in a Parquet table, read with ``read_deduped``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        landed = landed_before(batch, batch_id, table_dir)
        _land(first_deliveries(with_arrival_day(batch), landed), table_dir, batch_id)

    stream = read_feed_stream(spark, source_dir, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir), interval)


def read_deduped(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(table_dir).select(FEED_SCHEMA.names)


def _batch_path(base: str, part: str, batch_id: int) -> str:
    return f"{base}/{part}/batch={batch_id}"


def _write_batch(df: DataFrame, base: str, part: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(base, part, batch_id))


def daily_counted(records: DataFrame) -> DataFrame:
    """Flags valid records that arrive within 48 hours after their day ends."""
    rows = FD.normalised(records)
    return rows.withColumn("on_time", F.col("loaded_at") < F.date_add("day", 3).cast("timestamp_ntz"))


def _roll_up(batch: DataFrame, valid: DataFrame, keys: list[str], batch_id: int, out_dir: str, landed: DataFrame | None) -> None:
    """Writes a micro-batch's ``late`` records, its sums per ``keys`` as ``parts``, and the record ids it ``landed``.

    Copies of a record are equal, so all of them are late or none is: each table drops them on its own, and
    the sums shuffle only the columns that they need.
    """
    _write_batch(first_deliveries(valid.filter(~F.col("on_time")), landed).drop("on_time"), out_dir, "late", batch_id)
    counted = first_deliveries(valid.filter(F.col("on_time")).select("arrival_day", "rec_id", *keys, "views"), landed)
    parts = counted.groupBy(*keys).agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("records"))
    _write_batch(parts, out_dir, "parts", batch_id)
    _land(with_arrival_day(batch).select("rec_id", "arrival_day"), f"{out_dir}/landed", batch_id)


def roll_up_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Adds one micro-batch to the tables that ``run_daily_rollup`` describes."""
    landed = landed_before(batch, batch_id, f"{out_dir}/landed")
    with_reason = FD.with_reason(with_arrival_day(batch))
    invalid = first_deliveries(with_reason.filter(F.col("reason").isNotNull()).select("arrival_day", "rec_id", "reason"), landed)
    _write_batch(invalid.select("rec_id", "reason"), out_dir, "quarantine", batch_id)
    valid = daily_counted(with_reason.filter(F.col("reason").isNull()).drop("reason"))
    _roll_up(batch, valid, ["project", "title", "day"], batch_id, out_dir, landed)


def run_daily_rollup(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    interval: str | None = None,
):
    """Maintains daily views per page from the feed stream.

    Per micro-batch: invalid records go to ``quarantine``, valid records that come
    later than midnight at the start of day + 3 go to ``late``, and the rest are
    pre-aggregated per page and day into ``parts``; ``daily_table`` folds the parts.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        roll_up_batch(batch, batch_id, out_dir)

    stream = read_feed_stream(spark, source_dir, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir), interval)


def daily_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained daily table: per-batch partial sums folded per page and day."""
    parts = spark.read.parquet(f"{out_dir}/parts")
    return parts.groupBy("project", "title", "day").agg(
        F.sum("views").alias("views"), F.sum("records").alias("records")
    )


def late_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records dropped for arriving too late, per day of their hour."""
    return spark.read.parquet(f"{out_dir}/late").groupBy("day").agg(F.count(F.lit(1)).alias("late_records"))


def run_project_hourly(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    interval: str | None = None,
):
    """Hourly views per project in one-hour windows that close 48 hours after
    they end: a valid record counts only if it arrives before ``hour + 49h``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        landed = landed_before(batch, batch_id, f"{out_dir}/landed")
        valid = FD.clean(with_arrival_day(batch)).withColumn("project", FD.normalised_project())
        valid = valid.withColumn("on_time", F.col("loaded_at") < F.col("hour") + F.expr("INTERVAL 49 HOURS"))
        _roll_up(batch, valid, ["project", "hour"], batch_id, out_dir, landed)

    stream = read_feed_stream(spark, source_dir, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir), interval)


def project_hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = spark.read.parquet(f"{out_dir}/parts")
    return parts.groupBy("project", "hour").agg(F.sum("views").alias("views"), F.sum("records").alias("records"))
