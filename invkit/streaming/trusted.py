"""Incremental trusted layer: clean raw rows as they are appended.

Two queries share the raw stream: one appends cleaned rows to the trusted
table (partitioned by ingestion_date), one appends dead letters as JSON lines.
Both use Spark's file sink, whose commit log makes each micro-batch appear
exactly once even after a restart or replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invkit import schemas
from invkit.operators import cleaning
from invkit.session import utc_date
from invkit.sources.tables import stream_table
from invkit.streaming.common import run_to_end


def incremental_rows(raw: DataFrame) -> DataFrame:
    """Trusted rows stamped with the processing time of their micro-batch."""
    now = F.current_timestamp()
    return cleaning.cleanable_rows(raw).select(
        *cleaning.standard_columns(), F.col("_tags_linked").alias("webapp_linked"),
        F.substring("subscription_id", 1, 8).alias("subscription_short"),
        now.alias("ingestion_timestamp"), utc_date(now).alias("ingestion_date"))


def run_trusted_incremental(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    raw = stream_table(spark, source_dir, "raw_inventory")
    cleaned = incremental_rows(raw)
    rows_schema = cleaned.schema  # no file tells it when no row is kept
    rows = (cleaned.writeStream.format("parquet").partitionBy("ingestion_date")
            .option("checkpointLocation", f"{root}/_checkpoint/trusted").trigger(availableNow=True)
            .start(f"{root}/trusted_inventory"))
    dead = (cleaning.dead_letter_lines(cleaning.split_clean_rejects(raw)).writeStream.format("text")
            .option("checkpointLocation", f"{root}/_checkpoint/dead_letters").trigger(availableNow=True)
            .start(f"{root}/dead_letters/trusted"))
    run_to_end(rows)
    run_to_end(dead)
    cols = schemas.RAW_COLUMNS + ["webapp_linked", "subscription_short", "ingestion_timestamp", "ingestion_date"]
    return spark.read.schema(rows_schema).parquet(f"{root}/trusted_inventory").select(*cols)
