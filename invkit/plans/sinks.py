"""Writers shared by the jobs: layer tables, dead letters, lineage and event logs."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from invkit import schemas
from invkit.operators.cleaning import dead_letter_lines

ENTRY_GROUP = "inventory_entry_group"
TAG_TEMPLATE = "inventory_tag_template"


class RequiredFieldError(ValueError):
    """A REQUIRED column holds NULLs; the target table is left untouched."""


def guard_required(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail the write task that meets a NULL in a REQUIRED column."""
    nullable = [f.name for f in df.schema.fields if f.name in required and f.nullable]
    if not nullable:
        return df
    cond: Column = F.lit(False)
    for c in nullable:
        cond = cond | F.col(c).isNull()
    guard = F.when(cond, F.raise_error(F.lit("NULL in a REQUIRED column")))
    return df.filter(guard.isNull())


def write_sorted(df: DataFrame, path: str, partition_col: str, sort_cols: list[str]) -> int:
    """Replace a day-partitioned table; each task sorts its rows by ``sort_cols``.

    The whole table is replaced (static partition overwrite, so stale days
    disappear). Returns the number of rows written, observed during the write.
    """
    out = df.sortWithinPartitions(partition_col, *sort_cols)
    obs = Observation(f"rows_written_{uuid.uuid4().hex[:8]}")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_col).parquet(path))
    return int(obs.get["rows"])


def write_dead_letters(rejects: DataFrame, root: str, stage: str, run_id: str) -> str:
    """Write rejected rows as JSON lines under ``<root>/<stage>/run=<run_id>``."""
    path = f"{root.rstrip('/')}/{stage}/run={run_id}"
    dead_letter_lines(rejects).write.mode("overwrite").text(path)
    return path


def lineage_rows(spark: SparkSession, source: str, target: str, tag_field: str, tagged_at: _dt.datetime,
                 partition_counts: dict[_dt.date, int]) -> DataFrame:
    """Lineage records of one run: one per written partition with its row count."""
    rows = [(source, target, ENTRY_GROUP, TAG_TEMPLATE, tag_field, tagged_at, day, int(n))
            for day, n in sorted(partition_counts.items()) if n]
    return spark.createDataFrame(rows, schemas.LINEAGE_SCHEMA)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
