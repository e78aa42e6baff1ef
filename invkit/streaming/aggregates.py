"""Streaming aggregates: hourly event counts and running KPI counts.

Both run in update mode: each micro-batch emits the keys it changed, written
to its own batch folder; the current result is the latest version of each
key. Hourly windows close once the watermark passes their end plus the
allowed lateness, which bounds the state kept. Events are counted per object,
so no hour is one large value; objects are summed up when the counts are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invkit import schemas
from invkit.operators import cleaning, kpi
from invkit.sources.tables import stream_table
from invkit.streaming.common import batch_dir, latest_per_key, read_batches, run_to_end

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("event_type", T.StringType()),
    T.StructField("bucket", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("events", T.LongType()), T.StructField("bytes", T.LongType()),
])

KPI_SCHEMA = T.StructType([
    T.StructField("resource_group", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("resource_count", T.LongType()),
])


def hourly_object_events(events: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Per one-hour UTC window, event type and object: distinct events and bytes."""
    deduped = events.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["event_id"])
    return deduped.groupBy(F.window("event_time", "1 hour").alias("w"), "event_type", "bucket", "name").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes"),
    ).select(F.col("w.start").alias("window_start"), "event_type", "bucket", "name", "events", "bytes")


def hourly_event_counts(per_object: DataFrame) -> DataFrame:
    """Per one-hour UTC window and event type: distinct events, distinct objects, bytes."""
    return per_object.groupBy("window_start", "event_type").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("objects"), F.sum("bytes").alias("bytes"))


def _start_update(df: DataFrame, root: str, available_now: bool):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_dir(f"{root}/updates", batch_id))

    writer = (df.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint")
              .foreachBatch(process))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_events_per_hour(spark: SparkSession, source_dir: str, root: str, lateness: str = "3 days") -> DataFrame:
    events = stream_table(spark, source_dir, "bucket_events")
    run_to_end(_start_update(hourly_object_events(events, lateness), root, True))
    updates = read_batches(spark, f"{root}/updates", HOURLY_SCHEMA)
    return hourly_event_counts(latest_per_key(updates, ["window_start", "event_type", "bucket", "name"]))


def running_kpi(raw: DataFrame) -> DataFrame:
    """Rows counted per cleaned (resource_group, type), as the trusted rebuild would count them."""
    cleaned = cleaning.standardize(cleaning.cleanable_rows(raw))
    return kpi.filter_group_keys(cleaned).groupBy(*schemas.KPI_KEYS).agg(F.count(F.lit(1)).alias("resource_count"))


def run_kpi_running(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    raw = stream_table(spark, source_dir, "raw_inventory")
    run_to_end(_start_update(running_kpi(raw), root, True))
    return latest_per_key(read_batches(spark, f"{root}/updates", KPI_SCHEMA), schemas.KPI_KEYS)
