"""Continuous loader: push notifications in, raw rows and load events out.

Each micro-batch decodes its deliveries, resolves the object version each one
names, and loads only those objects (the landed objects are joined to the
batch first, so a batch parses only what it was told about). Loaded rows are
appended to the raw layer and one outcome per delivery is recorded.
Options: ``gated`` validates an object first and loads only objects that
pass; ``dedup`` processes only the first delivery of each message id,
remembering ids already processed in a table that survives restarts.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invkit import schemas
from invkit.operators import files, notifications
from invkit.sources.tables import stream_table
from invkit.streaming.common import batch_dir, first_per, read_batches, read_parts, run_to_end, write_parts

OUTCOME_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("message_id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("bucket", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("generation", T.LongType()),
    T.StructField("rows", T.LongType()),
])


@dataclasses.dataclass
class IngestPaths:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_inventory"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def load_events(self) -> str:
        return f"{self.root}/load_events"

    @property
    def validation_events(self) -> str:
        return f"{self.root}/validation_events"

    @property
    def seen_messages(self) -> str:
        return f"{self.root}/seen_messages"


def versions_of(landing: DataFrame, named: DataFrame) -> DataFrame:
    """The landed objects (all versions) of the (bucket, name) pairs a micro-batch names.

    A semi-join, so a backlog of any size stays off the driver.
    """
    return landing.join(named, ["bucket", "name"], "left_semi").select(*landing.columns)


SEEN_SCHEMA = T.StructType([T.StructField("message_id", T.StringType())])

#: Parts, by hash, in which the ids of processed messages are stored.
MESSAGE_PARTS = 1024


def seen_before(messages: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Ids of messages that other micro-batches processed, from the parts that those in ``messages`` fall in."""
    parts = [r[0] for r in messages.filter(F.col("message_id").isNotNull()).select("part").distinct().collect()]
    return read_parts(messages.sparkSession, root, "part", parts, SEEN_SCHEMA).filter(F.col("batch") != batch_id).select("message_id")


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df``, written to ``path`` and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landing: DataFrame,
                   schema_fields: DataFrame, paths: IngestPaths, gated: bool,
                   dedup: bool) -> None:
    batch = batch.select("delivery_id", "received_at", "body").persist()
    try:
        if dedup:
            d = notifications.deliveries(batch).select("delivery_id", "received_at", "message_id")
            d = first_per(d, "message_id", ["received_at", "delivery_id"])
            d = d.withColumn("part", F.pmod(F.xxhash64("message_id"), F.lit(MESSAGE_PARTS))).persist()
            d_new = d.join(seen_before(d, paths.seen_messages, batch_id), "message_id", "left_anti").persist()
            write_parts(d_new.filter(F.col("message_id").isNotNull()).select("message_id", "part"), paths.seen_messages, "part", batch_id)
            d = d_new
            batch = batch.join(d.select("delivery_id"), "delivery_id", "left_semi")
        # Each step is stored before the next one reads it: the steps stay small plans, a lost executor costs none
        # of them, and no object's bytes or records are kept in memory.
        decoded = _stored(notifications.deliveries(batch), batch_dir(f"{paths.root}/deliveries", batch_id))
        named = decoded.filter(F.col("status") == "decoded").select("bucket", "name").distinct()
        objects = versions_of(landing, named)
        checks = _stored(files.load_checks(objects, schema_fields).select("generation", "accepted", "rows_loaded"),
                         batch_dir(f"{paths.root}/checks", batch_id))
        outcomes = notifications.delivery_outcomes(batch, objects, schema_fields, gated=gated, checks=checks, decoded=decoded)
        outcomes = _stored(outcomes.select(*OUTCOME_SCHEMA.fieldNames()), batch_dir(paths.outcomes, batch_id))
        loaded = outcomes.filter(F.col("status") == "loaded").select("delivery_id", "generation")
        accepted = landing.join(loaded.select("generation").distinct(), "generation", "left_semi").select(*landing.columns)
        records = files.parse_objects(accepted, "csv").filter(F.col("record_no") > 1).join(loaded, "generation")
        files.bind_raw(records, schema_fields).write.mode("overwrite").parquet(batch_dir(paths.raw, batch_id))
        (notifications.load_events(outcomes).write.mode("overwrite").partitionBy("status")
         .parquet(batch_dir(paths.load_events, batch_id)))
        if gated:
            ev = outcomes.filter(F.col("reason").isNotNull()).select(
                "delivery_id", F.col("name").alias("file"), "bucket", "generation",
                F.when(F.col("reason") == "passed", F.lit("success")).otherwise(F.lit("error")).alias("status"),
                "reason")
            ev.write.mode("overwrite").partitionBy("status").parquet(batch_dir(paths.validation_events, batch_id))
    finally:
        batch.unpersist()


def start_ingest(spark: SparkSession, source_dir: str, landing: DataFrame, schema_fields: DataFrame,
                 paths: IngestPaths, gated: bool = False, dedup: bool = False, available_now: bool = True,
                 max_files_per_trigger: int | None = None):
    """Start the loader stream over the ``push_envelopes`` table in ``source_dir``.

    With ``dedup`` a message id is never loaded again, however late it returns.
    Only stored ids of the same hash are read to tell.
    """
    stream = stream_table(spark, source_dir, "push_envelopes", max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda df, bid: _process_batch(spark, df, bid, landing, schema_fields, paths, gated, dedup))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def outcomes(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Every delivery processed so far, one row each."""
    return read_batches(spark, paths.outcomes, OUTCOME_SCHEMA).drop("batch")


def raw_appended(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return read_batches(spark, paths.raw, schemas.RAW_SCHEMA).drop("batch")


def run_ingest(spark: SparkSession, source_dir: str, landing: DataFrame, schema_fields: DataFrame,
               paths: IngestPaths, gated: bool = False, dedup: bool = False) -> DataFrame:
    run_to_end(start_ingest(spark, source_dir, landing, schema_fields, paths, gated, dedup))
    return outcomes(spark, paths)
