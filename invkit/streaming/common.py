"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from invkit.sources.tables import child_names, table_exists


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs under ``root`` (empty when nothing was written yet)."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    if not table_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def read_parts(spark: SparkSession, root: str, column: str, values: list, schema: T.StructType) -> DataFrame:
    """The rows that :func:`write_parts` stored under some values of ``column``, with their ``batch``.

    Only the folders of these values are listed and read, however many there are.
    """
    there = sorted({f"{column}={v}" for v in values} & set(child_names(spark, root)))
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    if not there:
        return spark.createDataFrame([], full)
    found = spark.read.schema(full).option("basePath", root).parquet(*[f"{root}/{name}" for name in there])
    return found.select(*full.fieldNames())


def write_parts(df: DataFrame, root: str, column: str, batch_id: int) -> None:
    """Store a micro-batch's rows by ``column``; when it is run again, it replaces its own."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column, "batch").parquet(root))


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch") -> DataFrame:
    """The most recent version of each key among update-mode outputs."""
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in df.columns if c not in keys]), F.col(order)).alias("r"))
    return latest.select(*keys, "r.*").drop(order)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def first_per(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Within one micro-batch, the first row of each key by ``order``; rows with a NULL key all stay."""
    rn = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    first = df.filter(F.col(key).isNotNull()).withColumn("__rn", rn).filter("__rn = 1").drop("__rn")
    return first.unionByName(df.filter(F.col(key).isNull()))


def state_before(spark: SparkSession, root: str, schema: T.StructType, batch_id: int | None = None) -> DataFrame:
    """The state that the last micro-batch before ``batch_id``, or the last of all, left under ``root``.

    A micro-batch that is run again finds the same state as before, so it
    writes the same results.
    """
    done = [int(n.removeprefix("batch=")) for n in child_names(spark, root) if n.startswith("batch=")]
    last = max((b for b in done if (batch_id is None or b < batch_id) and table_exists(spark, f"{batch_dir(root, b)}/_SUCCESS")),
               default=None)
    return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(batch_dir(root, last))


def start_batches(stream: DataFrame, root: str, process, available_now: bool = True) -> StreamingQuery:
    """Run ``process(batch, batch_id)`` on every micro-batch of ``stream``, with its progress kept under ``root``."""
    writer = stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(process)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
