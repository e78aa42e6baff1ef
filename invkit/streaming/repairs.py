"""Alerts on objects whose load failed and was not repaired in time.

Deliveries of an object are followed in order of their arrival. A failed one
opens an incident, which a successful load within ``REPAIR_HOURS`` ends. The
state between micro-batches is the open incidents, each in the form of a
delivery that stands for all its failures, so it is simply read before the new
deliveries of its object.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invkit.operators import notifications
from invkit.sources.tables import stream_table
from invkit.streaming.common import batch_dir, read_batches, run_to_end, start_batches, state_before
from invkit.streaming.ingest import versions_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

#: How long a failed load may wait for its repair.
REPAIR_HOURS = 1
_WAIT = REPAIR_HOURS * 3_600_000_000

INCIDENT_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("bucket", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("failed_at", T.TimestampType()), T.StructField("failures", T.LongType()),
])
CLOCK_SCHEMA = T.StructType([T.StructField("latest", T.LongType())])


def follow(deliveries: Iterator[tuple]) -> Iterator[tuple]:
    """Incidents that no load ended, from deliveries (id, bucket, name, status, microseconds, failures) sorted by object and time."""
    incident = None
    for one in deliveries:
        if incident and (one[1:3] != incident[1:3] or one[4] > incident[4] + _WAIT):
            yield incident
            incident = None
        if one[3] == "loaded":
            incident = None
        elif incident:
            incident = (*incident[:5], incident[5] + one[5])
        else:
            incident = one
    if incident:
        yield incident


def open_incidents(deliveries: DataFrame) -> DataFrame:
    """The incidents in ``deliveries`` (see :data:`INCIDENT_SCHEMA`) that no load has ended, whether or not their time is up.

    One object's deliveries stream through one task, which holds one incident at a time.
    """
    names = INCIDENT_SCHEMA.fieldNames()
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(follow(row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns])))
        columns = zip(*found) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    timed = deliveries.select(*[F.unix_micros(n).alias(n) if n == "failed_at" else n for n in names])
    sorted_rows = timed.repartition("bucket", "name").sortWithinPartitions("bucket", "name", "failed_at", "delivery_id")
    schema = ", ".join(f"{f.name} {'bigint' if f.name == 'failed_at' else f.dataType.simpleString()}" for f in INCIDENT_SCHEMA)
    return sorted_rows.mapInArrow(run, schema).withColumn("failed_at", F.timestamp_micros("failed_at")).select(*names)


def start_repairs(spark: SparkSession, source_dir: str, landing: DataFrame, schema_fields: DataFrame, root: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Follow ``push_envelopes`` in ``source_dir``, which come in order of ``received_at``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.select("delivery_id", "received_at", "body").persist()
        decoded = notifications.deliveries(batch).persist()
        objects = versions_of(landing, decoded.filter("status = 'decoded'").select("bucket", "name").distinct())
        outcomes = notifications.delivery_outcomes(batch, objects, schema_fields, decoded=decoded)
        new = outcomes.filter(F.col("status").isin("loaded", "load_failed", "download_failed")).select(
            "delivery_id", "bucket", "name", "status", F.col("received_at").alias("failed_at"), F.lit(1).cast("long").alias("failures"))
        incidents = open_incidents(state_before(session, f"{root}/open", INCIDENT_SCHEMA, batch_id).unionByName(new)).persist()
        clock = state_before(session, f"{root}/clock", CLOCK_SCHEMA, batch_id).unionByName(
            batch.select(F.unix_micros("received_at").alias("latest"))).agg(F.max("latest").alias("latest")).first()["latest"]
        over = F.lit(False) if clock is None else F.unix_micros("failed_at") + _WAIT < clock
        incidents.filter(over).write.mode("overwrite").parquet(batch_dir(f"{root}/alerts", batch_id))
        incidents.filter(~over).write.mode("overwrite").parquet(batch_dir(f"{root}/open", batch_id))
        session.createDataFrame([(clock,)], CLOCK_SCHEMA).write.mode("overwrite").parquet(batch_dir(f"{root}/clock", batch_id))
        for cached in (incidents, decoded, batch):
            cached.unpersist()

    return start_batches(stream_table(spark, source_dir, "push_envelopes", max_files_per_trigger), root, process, available_now)


def unrepaired_loads(spark: SparkSession, root: str) -> DataFrame:
    """One alert per incident whose time is over by the latest delivery.

    An incident of exactly that age stays open for other deliveries of the same moment, but is shown.
    """
    latest = state_before(spark, f"{root}/clock", CLOCK_SCHEMA).agg(F.max("latest")).first()[0]
    due = F.lit(False) if latest is None else F.unix_micros("failed_at") + _WAIT <= latest
    columns = INCIDENT_SCHEMA.fieldNames()
    return read_batches(spark, f"{root}/alerts", INCIDENT_SCHEMA).select(*columns).union(
        state_before(spark, f"{root}/open", INCIDENT_SCHEMA).filter(due).select(*columns))


def run_repairs(spark: SparkSession, source_dir: str, landing: DataFrame, schema_fields: DataFrame, root: str, **options) -> DataFrame:
    run_to_end(start_repairs(spark, source_dir, landing, schema_fields, root, **options))
    return unrepaired_loads(spark, root)
