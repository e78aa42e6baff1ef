"""A persistent history of every resource, merged from successive trusted snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invkit import schemas
from invkit.sources.tables import child_names, table_exists

HISTORY_SCHEMA = T.StructType(schemas.RAW_SCHEMA.fields + [
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])
_STORED_SCHEMA = T.StructType(HISTORY_SCHEMA.fields + [
    T.StructField("merged", T.LongType()),
    T.StructField("is_current", T.BooleanType()),
])


def _last_merged(spark: SparkSession, root: str) -> int | None:
    """Time (in microseconds) of the latest snapshot whose merge was completed."""
    merged = [int(n.removeprefix("merged=")) for n in child_names(spark, root) if n.startswith("merged=")]
    return max((m for m in merged if table_exists(spark, f"{root}/merged={m}/_SUCCESS")), default=None)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every resource, with its validity and whether it is current."""
    last = _last_merged(spark, root)
    if last is None:
        return spark.createDataFrame([], HISTORY_SCHEMA).withColumn("is_current", F.lit(True))
    merges = spark.read.schema(_STORED_SCHEMA).parquet(root)
    kept = (F.col("merged") == last) | ((F.col("merged") < last) & ~F.col("is_current"))
    return merges.filter(kept).select(*HISTORY_SCHEMA.fieldNames(), "is_current")


def merge_snapshot(spark: SparkSession, snapshot: DataFrame, root: str) -> None:
    """Merge a full trusted snapshot, taken at its smallest ingestion time, into the history under ``root``.

    Among rows of one id, the latest represents it; among equally late ones,
    that with the greatest columns. A version ends when a later snapshot shows
    the id with other values or not at all. Each merge adds a folder with the
    versions it ended and those now current, so ended versions are written
    once. A snapshot no later than the last one merged, or without rows,
    changes nothing.
    """
    taken = snapshot.select(F.unix_micros(F.min("ingestion_timestamp")).alias("t")).first().t
    last = _last_merged(spark, root)
    if taken is None or (last is not None and taken <= last):
        return
    columns = schemas.RAW_COLUMNS
    found = snapshot.groupBy("id").agg(F.max(F.struct("ingestion_timestamp", *columns)).alias("new")).select("id", "new")
    current = read_history(spark, root).filter("is_current").select("id", F.struct(*HISTORY_SCHEMA.fieldNames()).alias("old"))
    both = current.alias("c").join(found.alias("f"), F.col("c.id").eqNullSafe(F.col("f.id")), "full").select("old", "new")

    same = F.struct(*[F.col(f"old.{c}") for c in columns]).eqNullSafe(F.struct(*[F.col(f"new.{c}") for c in columns]))
    now, never = F.timestamp_micros(F.lit(taken)), F.lit(None).cast("timestamp")

    def version(side: str, start, end):
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in columns], start.alias("valid_from"),
                        end.alias("valid_to"), end.isNull().alias("is_current"))

    kept = version("old", F.col("old.valid_from"), F.when(~same, now))
    started = F.when(F.col("new").isNotNull() & ~same, version("new", now, never))
    versions = F.filter(F.array(F.when(F.col("old").isNotNull(), kept), started), lambda v: v.isNotNull())
    both.select(F.inline(versions)).write.mode("overwrite").partitionBy("is_current").parquet(f"{root}/merged={taken}")
