"""Business counts kept in a stored table and brought up to date by what changed.

The table is a folder per merge, named for the time of the rebuild it brought
in. The first holds all counts. Later ones hold only the pairs of resource
group and type whose count changed, with 0 for those that are gone. Readers
take the latest count of each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invkit import schemas
from invkit.operators.kpi import filter_group_keys
from invkit.session import utc_date
from invkit.sources.tables import child_names, table_exists

COUNTS_SCHEMA = T.StructType([
    T.StructField("resource_group", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("resource_count", T.LongType()), T.StructField("report_date", T.DateType()),
])
_STORED_SCHEMA = T.StructType(COUNTS_SCHEMA.fields + [T.StructField("merged", T.LongType())])


def _last_merged(spark: SparkSession, root: str) -> int | None:
    merged = [int(n.removeprefix("merged=")) for n in child_names(spark, root) if n.startswith("merged=")]
    return max((m for m in merged if table_exists(spark, f"{root}/merged={m}/_SUCCESS")), default=None)


def _taken(rebuild: DataFrame) -> int | None:
    """When a trusted rebuild was made: its smallest ingestion time in microseconds, NULL for an empty one."""
    return rebuild.select(F.unix_micros(F.min("ingestion_timestamp"))).first()[0]


def _on(taken: int):
    return utc_date(F.timestamp_micros(F.lit(taken)))


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored count of every pair that has resources, with the date of the rebuild that last changed it."""
    last = _last_merged(spark, root)
    if last is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    merges = spark.read.schema(_STORED_SCHEMA).parquet(root).filter(F.col("merged") <= last)
    latest = merges.groupBy(*schemas.KPI_KEYS).agg(F.max_by(F.struct("resource_count", "report_date"), "merged").alias("latest"))
    return latest.select(*schemas.KPI_KEYS, "latest.*").filter("resource_count > 0")


def store_counts(spark: SparkSession, trusted: DataFrame, root: str) -> None:
    """Count a whole trusted rebuild into a new table under ``root``."""
    taken = _taken(trusted) or 0
    counts = filter_group_keys(trusted).groupBy(*schemas.KPI_KEYS).agg(F.count(F.lit(1)).alias("resource_count"))
    counts.withColumn("report_date", _on(taken)).write.parquet(f"{root}/merged={taken}")


def count_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Per resource group and type: by how much its count changed between two rebuilds, where it did.

    Rows of the previous rebuild count -1 and current ones +1, so unchanged
    resources cancel out in the tasks that read them.
    """
    signed = [filter_group_keys(rows).select(*schemas.KPI_KEYS, F.lit(sign).alias("sign")) for rows, sign in ((previous, -1), (current, 1))]
    return signed[0].union(signed[1]).groupBy(*schemas.KPI_KEYS).agg(F.sum("sign").alias("change")).filter("change <> 0")


def merge_rebuild(spark: SparkSession, previous: DataFrame, current: DataFrame, root: str) -> None:
    """Bring the counts under ``root``, which stand at rebuild ``previous``, up to rebuild ``current``.

    Only pairs whose count changed are written, dated by ``current``. A rebuild
    that is merged already changes nothing. If the counts stand at any other
    rebuild, the changes would not fit them: that is an error.
    """
    last, taken = _last_merged(spark, root), _taken(current)
    if taken is None and last is not None:
        taken = last + 1  # an empty rebuild has no time of its own
    if last is None or (_taken(previous) or 0) != last:
        if last is not None and taken == last:
            return
        raise ValueError(f"the counts under {root} do not stand at the previous rebuild")
    if taken <= last:
        return
    stored = read_counts(spark, root).select(*schemas.KPI_KEYS, "resource_count")
    changed = count_changes(previous, current).join(stored, schemas.KPI_KEYS, "left")
    count = F.coalesce("resource_count", F.lit(0)) + F.col("change")
    changed.select(*schemas.KPI_KEYS, count.alias("resource_count"), _on(taken).alias("report_date")).write.mode("overwrite").parquet(
        f"{root}/merged={taken}")
