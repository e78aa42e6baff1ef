"""Continuous validation: one verdict per object-finalize event.

A redelivered event is one whose event_id was judged before, or that is
repeated within its micro-batch. So events get their verdict however late they
arrive, and the stream keeps no state. Ids of judged events are stored by the
day of the event, which a repeated one shares, so a micro-batch reads only the
days of its own events. It validates only the object versions they name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invkit.operators import files
from invkit.session import utc_date
from invkit.sources.tables import stream_table
from invkit.streaming.common import batch_dir, read_batches, read_parts, run_to_end, write_parts

VERDICT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("bucket", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("generation", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("reason", T.StringType()),
])

JUDGED_SCHEMA = T.StructType([T.StructField("event_id", T.LongType())])


def judged_before(events: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Ids of events judged in other micro-batches, as far as ``events`` could repeat them."""
    days = [r[0] for r in events.select(utc_date(F.col("event_time")).cast("string")).distinct().collect()]
    return read_parts(events.sparkSession, f"{root}/judged", "day", days, JUDGED_SCHEMA).filter(F.col("batch") != batch_id).select("event_id")


def verdicts_for_events(finalizes: DataFrame, landing: DataFrame) -> DataFrame:
    """Verdicts of the object versions named by finalize events (same bucket and generation)."""
    named = finalizes.select("bucket", "generation").filter(F.col("generation").isNotNull()).distinct()
    objects = landing.join(named, ["bucket", "generation"], "left_semi").select(*landing.columns)
    v = files.validate_files(objects).select("generation", F.col("bucket").alias("vb"), "status", "reason")
    j = finalizes.join(v, (finalizes.generation == v.generation) & (finalizes.bucket == v.vb), "left")
    reason = F.coalesce(F.col("reason"), F.lit("download_failed"))
    return j.select("event_id", finalizes.bucket, "name", finalizes.generation,
                    F.when(reason == "passed", F.lit("success")).otherwise(F.lit("error")).alias("status"),
                    reason.alias("reason"))


def start_validate(spark: SparkSession, source_dir: str, landing: DataFrame, root: str,
                   available_now: bool = True):
    events = stream_table(spark, source_dir, "bucket_events")
    finals = events.filter(F.col("event_type") == "OBJECT_FINALIZE")

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["event_id"]).join(judged_before(batch, root, batch_id), "event_id", "left_anti").persist()
        out = verdicts_for_events(fresh, landing).persist()
        out.write.mode("overwrite").parquet(batch_dir(f"{root}/verdicts", batch_id))
        (out.withColumnRenamed("name", "file").write.mode("overwrite").partitionBy("status")
         .parquet(batch_dir(f"{root}/validation_events", batch_id)))
        write_parts(fresh.select("event_id", utc_date(F.col("event_time")).alias("day")), f"{root}/judged", "day", batch_id)
        out.unpersist()
        fresh.unpersist()

    writer = finals.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_validate(spark: SparkSession, source_dir: str, landing: DataFrame, root: str) -> DataFrame:
    run_to_end(start_validate(spark, source_dir, landing, root))
    return read_batches(spark, f"{root}/verdicts", VERDICT_SCHEMA).drop("batch")
