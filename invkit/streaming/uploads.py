"""Uploads followed over time: those that no notification announced, and bursts of them.

Bucket events come up to ``LATE_HOURS`` late. Each micro-batch starts from the
state that the one before left, adds what is new, and moves to the results what
no later row can change. Results are those, and what the state already shows:
so alerts do not wait for latecomers, and a latecomer can still correct them.
Rows that come even later are not counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invkit.functions.payload import decode_envelopes
from invkit.sources.tables import stream_table
from invkit.streaming.common import batch_dir, read_batches, run_to_end, start_batches, state_before

#: How long after its time a bucket event can arrive.
LATE_HOURS = 48
#: How long before or after an upload a notification can announce it.
ANNOUNCE_HOURS = 24
#: An upload this long after the one before starts a new burst.
QUIET_HOURS = 6

UPLOAD_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("bucket", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("generation", T.LongType()), T.StructField("event_time", T.TimestampType()),
])
NOTICE_SCHEMA = T.StructType([
    T.StructField("bucket", T.StringType()), T.StructField("name", T.StringType()), T.StructField("version", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
#: The latest time seen in each input, in microseconds.
CLOCK_SCHEMA = T.StructType([T.StructField("event_time", T.LongType()), T.StructField("received_at", T.LongType())])
BURST_SCHEMA = T.StructType([
    T.StructField("bucket", T.StringType()), T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType()),
    T.StructField("uploads", T.LongType()), T.StructField("bytes", T.LongType()),
])
SEEN_SCHEMA = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("event_time", T.TimestampType())])


#: Microseconds of an hour.
_HOUR = 3_600_000_000


def _since(time: str, moment: int | None) -> Column:
    """Whether a row's time is not before a moment (in microseconds); all are while there is none."""
    return F.lit(True) if moment is None else F.unix_micros(time) >= moment


def _clock(spark: SparkSession, root: str, batch_id: int | None, batch: DataFrame | None = None) -> DataFrame:
    """One row: the latest times after ``batch``, or as the state has them."""
    times = state_before(spark, f"{root}/clock", CLOCK_SCHEMA, batch_id)
    if batch is not None:
        times = times.unionByName(batch.select(*[F.unix_micros(name).alias(name) for name in CLOCK_SCHEMA.fieldNames()]))
    return times.agg(F.max("event_time").alias("event_time"), F.max("received_at").alias("received_at"))


def unannounced(uploads: DataFrame, notices: DataFrame) -> DataFrame:
    """``uploads`` without those that one of the ``notices`` names within a day."""
    close = F.abs(F.unix_micros("received_at") - F.unix_micros("event_time")) <= ANNOUNCE_HOURS * _HOUR
    same = [uploads["bucket"] == notices["bucket"], uploads["name"] == notices["name"],
            uploads["generation"].cast("string") == notices["version"], close]
    return uploads.join(notices, same, "left_anti")


def start_unannounced(spark: SparkSession, source_dir: str, root: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Follow ``bucket_events`` and ``push_envelopes`` in ``source_dir`` together.

    The state holds uploads not announced yet, notifications, and the latest
    time of either input. What is older than the slower input's time, less the
    lateness of events and the day for announcing, can no longer match.
    """
    def missing(schema: T.StructType) -> list[Column]:
        return [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]

    body = T.StructType([T.StructField("received_at", T.TimestampType()), T.StructField("body", T.StringType())])
    events = stream_table(spark, source_dir, "bucket_events", max_files_per_trigger).filter("event_type = 'OBJECT_FINALIZE'")
    pushes = stream_table(spark, source_dir, "push_envelopes", max_files_per_trigger)
    both = events.select(*UPLOAD_SCHEMA.fieldNames(), *missing(body)).union(pushes.select(*missing(UPLOAD_SCHEMA), "received_at", "body"))

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        before, now = _clock(session, root, batch_id).first(), _clock(session, root, batch_id, batch).first()

        def oldest(clock):
            """Rows before this time can no longer match."""
            return None if None in tuple(clock) else min(clock) - (LATE_HOURS + ANNOUNCE_HOURS) * _HOUR

        new = batch.filter(F.col("event_id").isNotNull() & _since("event_time", oldest(before))).select(*UPLOAD_SCHEMA.fieldNames())
        uploads = state_before(session, f"{root}/uploads", UPLOAD_SCHEMA, batch_id).unionByName(new).dropDuplicates(["event_id"])
        told = decode_envelopes(batch.filter(F.col("body").isNotNull()).select("received_at", "body"), with_version=True)
        notices = state_before(session, f"{root}/notices", NOTICE_SCHEMA, batch_id).unionByName(
            told.filter("status = 'decoded' AND version IS NOT NULL").select(*NOTICE_SCHEMA.fieldNames())).persist()
        left = unannounced(uploads, notices).persist()
        open_ones = _since("event_time", oldest(now))
        left.filter(~open_ones).write.mode("overwrite").parquet(batch_dir(f"{root}/unannounced", batch_id))
        left.filter(open_ones).write.mode("overwrite").parquet(batch_dir(f"{root}/uploads", batch_id))
        notices.filter(_since("received_at", oldest(now))).write.mode("overwrite").parquet(batch_dir(f"{root}/notices", batch_id))
        session.createDataFrame([now], CLOCK_SCHEMA).write.mode("overwrite").parquet(batch_dir(f"{root}/clock", batch_id))
        for cached in (left, notices, batch):
            cached.unpersist()

    return start_batches(both, root, process, available_now)


def unannounced_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads that nothing has announced although their day is over by the latest notification."""
    final = read_batches(spark, f"{root}/unannounced", UPLOAD_SCHEMA).drop("batch")
    latest = _clock(spark, root, None).first()["received_at"]
    due = F.lit(False) if latest is None else F.unix_micros("event_time") + ANNOUNCE_HOURS * _HOUR <= latest
    columns = UPLOAD_SCHEMA.fieldNames()
    return final.select(*columns).union(state_before(spark, f"{root}/uploads", UPLOAD_SCHEMA).filter(due).select(*columns))


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Join bursts of one bucket between which no ``QUIET_HOURS`` passed."""
    earlier = Window.partitionBy("bucket").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.unix_micros("started_at") < F.unix_micros(reached) + QUIET_HOURS * _HOUR, 0).otherwise(1)
    return bursts.withColumn("starts", starts).withColumn("burst", F.sum("starts").over(earlier)).groupBy("bucket", "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("uploads").alias("uploads"),
        F.sum("bytes").alias("bytes")).drop("burst")


def start_bursts(spark: SparkSession, source_dir: str, root: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Follow ``bucket_events`` in ``source_dir``.

    Uploads are first summed by bucket and hour, as those of one hour are in
    one burst anyway. The state holds the bursts that a late upload can still
    reach, and the ids of events that can still come again.
    """
    events = stream_table(spark, source_dir, "bucket_events", max_files_per_trigger).filter("event_type = 'OBJECT_FINALIZE'")

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen = state_before(session, f"{root}/seen", SEEN_SCHEMA, batch_id).persist()
        batch = batch.select("event_id", "event_time", "bucket", "size_bytes").persist()
        before, latest = (rows.agg(F.unix_micros(F.max("event_time"))).first()[0] for rows in (seen, seen.unionByName(batch.select(*seen.columns))))
        oldest, next_oldest = (None if t is None else t - LATE_HOURS * _HOUR for t in (before, latest))
        new = batch.filter(_since("event_time", oldest)).dropDuplicates(["event_id"]).join(seen, "event_id", "left_anti").persist()
        sums = new.groupBy("bucket", F.date_trunc("hour", "event_time").alias("hour")).agg(
            F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"), F.count(F.lit(1)).alias("uploads"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("bytes")).drop("hour")
        bursts = merge_bursts(state_before(session, f"{root}/open", BURST_SCHEMA, batch_id).unionByName(sums)).persist()
        reachable = _since("ended_at", None if next_oldest is None else next_oldest - QUIET_HOURS * _HOUR + 1)
        bursts.filter(~reachable).write.mode("overwrite").parquet(batch_dir(f"{root}/closed", batch_id))
        bursts.filter(reachable).write.mode("overwrite").parquet(batch_dir(f"{root}/open", batch_id))
        seen.unionByName(new.select(*seen.columns)).filter(_since("event_time", next_oldest)).write.mode("overwrite").parquet(
            batch_dir(f"{root}/seen", batch_id))
        for cached in (bursts, new, batch, seen):
            cached.unpersist()

    return start_batches(events, root, process, available_now)


def upload_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Every burst so far, those that may still grow included."""
    columns = BURST_SCHEMA.fieldNames()
    return read_batches(spark, f"{root}/closed", BURST_SCHEMA).select(*columns).union(
        state_before(spark, f"{root}/open", BURST_SCHEMA).select(*columns))


def run_unannounced(spark: SparkSession, source_dir: str, root: str, **options) -> DataFrame:
    run_to_end(start_unannounced(spark, source_dir, root, **options))
    return unannounced_uploads(spark, root)


def run_bursts(spark: SparkSession, source_dir: str, root: str, **options) -> DataFrame:
    run_to_end(start_bursts(spark, source_dir, root, **options))
    return upload_bursts(spark, root)
