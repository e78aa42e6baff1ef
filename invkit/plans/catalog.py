"""A persistent object catalog kept current from the bucket event feed."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from invkit import schemas
from invkit.operators.notifications import distinct_events, latest_object_state
from invkit.sources.tables import table_exists


def merge_events(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Merge new bucket events into the catalog under ``root`` and return the current catalog.

    Events are kept once per event_id in ``<root>/events``; an event already
    applied is skipped, so replaying a feed changes nothing. The catalog
    (``<root>/catalog``) is the state those events lead to when applied in
    event_time order, whatever order they arrived in. Each merge writes a new
    snapshot folder under ``<root>/catalog``, so a reader of an earlier
    snapshot is never disturbed by a later merge.
    """
    log_path = f"{root}/events"
    cat_path = f"{root}/catalog/snapshot={datetime.datetime.now(datetime.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
    new = distinct_events(events)
    if table_exists(spark, log_path):
        seen = spark.read.schema(schemas.BUCKET_EVENT_SCHEMA).parquet(log_path).select("event_id")
        new = new.join(seen, "event_id", "left_anti")
    new.select(*schemas.BUCKET_EVENT_SCHEMA.fieldNames()).write.mode("append").parquet(log_path)
    log = spark.read.schema(schemas.BUCKET_EVENT_SCHEMA).parquet(log_path)
    latest_object_state(log).write.mode("errorifexists").parquet(cat_path)
    return spark.read.parquet(cat_path)
