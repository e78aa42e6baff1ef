"""Loading landed exports into the raw layer, and the daily cycle built on it."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from invkit import schemas
from invkit.functions.text import pascal_to_snake
from invkit.operators import files
from invkit.plans import layers, sinks
from invkit.session import ensure_conf, to_utc_datetime


@dataclasses.dataclass
class LoadReport:
    """Where a load wrote its rows and its events, one per object."""

    appended_path: str
    events_path: str


def load_events_per_object(checks: DataFrame, landing: DataFrame) -> DataFrame:
    """One load event per object: rows loaded, or an error code with the rule broken.

    ``details`` also carries the object's header converted to snake_case, the
    names a load writes.
    """
    header = files.parse_objects(landing, "csv", header_only=True).filter(F.col("record_no") == 1).select(
        "generation", F.concat_ws(",", F.transform(files.strip_bom(F.col("fields")), pascal_to_snake)).alias("snake"))
    j = checks.join(header, "generation", "left")
    details = F.when(F.col("accepted"), F.concat(F.lit("columns: "), F.coalesce("snake", F.lit("")))).otherwise(
        F.concat(F.col("reason"), F.lit(" at record "), F.coalesce(F.col("record_no").cast("string"), F.lit("-"))))
    return j.select(F.col("name").alias("file"), "generation",
                    F.when(F.col("accepted"), F.lit("success")).otherwise(F.lit("error")).alias("status"),
                    F.when(F.col("accepted"), F.col("rows_loaded")).alias("rows"),
                    F.when(~F.col("accepted"), F.lit("load_failed")).alias("error"), details.alias("details"))


def csv_load_append(spark: SparkSession, landing: DataFrame, schema_fields: DataFrame, raw_path: str,
                    events_path: str) -> LoadReport:
    """Append every acceptable landed object to the raw table, all or nothing per object.

    The declared raw schema (from ``schema_fields``) must match the fixed
    19-column layout before anything is appended. Rows of rejected objects are
    never appended; one load event per object is appended to the event log,
    partitioned by status.
    """
    ensure_conf(spark)
    declared = [name for _, name, _, _ in schemas.declared_fields(schema_fields, "raw_inventory")]
    if declared != schemas.RAW_COLUMNS:
        raise sinks.RequiredFieldError(f"declared raw schema differs from the load layout: {declared}")
    # Records are read once to judge an object and once more to load it. Keeping them in between would take as much
    # room as everything that landed; of the checks there is one row per object.
    checks = files.load_checks(landing, schema_fields).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = landing.join(checks.filter("accepted").select("generation"), "generation", "left_semi").select(*landing.columns)
        records = files.parse_objects(accepted, "csv").filter(F.col("record_no") > 1)
        files.bind_raw(records, schema_fields).write.mode("append").parquet(raw_path)
        sinks.append(load_events_per_object(checks, landing), events_path, ["status"])
    finally:
        checks.unpersist()
    return LoadReport(raw_path, events_path)


def daily_cycle(spark: SparkSession, raw: DataFrame, landing: DataFrame, schema_fields: DataFrame,
                paths: layers.LayerPaths, run_ts=None) -> tuple[layers.RunReport, layers.RunReport]:
    """One day end to end: load every landed export, then rebuild trusted and business.

    ``raw`` is the raw layer as it stood; loaded rows are appended under
    ``paths.raw`` and the rebuild reads both. A rejected object only produces
    an error event; it never stops the cycle.
    """
    when = to_utc_datetime(run_ts)
    csv_load_append(spark, landing, schema_fields, paths.raw, paths.load_events)
    appended = spark.read.schema(schemas.RAW_SCHEMA).parquet(paths.raw)
    combined = raw.select(*schemas.RAW_COLUMNS).unionByName(appended)
    trusted = layers.build_trusted(spark, combined, paths, when)
    business = layers.build_business(spark, layers.read_trusted(spark, paths.trusted), paths, when)
    return trusted, business
