"""Business counts of past days, rebuilt from the exports that had landed by then.

Each daily run replaces the business table, and with it all earlier report
dates. The landed exports are still there, so the counts of any past day can
be had again from what was uploaded up to its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invkit import schemas
from invkit.operators import cleaning, files, kpi
from invkit.plans import sinks
from invkit.plans.layers import read_business
from invkit.session import ensure_conf, to_utc_datetime, utc_date


def counts_by_day(landing: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """Per UTC day, resource group and type: the rows that all loads up to that day's end had brought in.

    Loaded rows are counted per export, then per upload day; sums over the days
    give what was there by then. A count stands until the pair's next upload,
    or until the last day on which anything landed.
    """
    loaded = files.accepted_records(landing, schema_fields)
    rows = cleaning.cleanable_rows(files.bind_raw(loaded, schema_fields, "generation")).select("generation", *cleaning.standard_columns())
    per_export = kpi.filter_group_keys(rows).groupBy("generation", *schemas.KPI_KEYS).agg(F.count(F.lit(1)).alias("n"))
    uploads = landing.select("generation", utc_date(F.col("time_created")).alias("day"))
    added = per_export.join(uploads, "generation").groupBy("day", *schemas.KPI_KEYS).agg(F.sum("n").alias("n"))
    # One row per day on which the pair was uploaded.
    days = Window.partitionBy(*schemas.KPI_KEYS).orderBy("day")
    last = uploads.agg(F.max("day")).first()[0]
    until = F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(last))
    standing = added.select(*schemas.KPI_KEYS, F.sum("n").over(days).alias("resource_count"), "day", until.alias("until"))
    return standing.select(*schemas.KPI_KEYS, "resource_count", F.explode(F.sequence("day", "until")).alias("report_date"))


def backfill_business(spark: SparkSession, landing: DataFrame, schema_fields: DataFrame, path: str, lineage_path: str, run_ts=None) -> None:
    """Write the counts of every past day to the business table under ``path``.

    Only the days that have counts are replaced, so a rerun adds nothing twice
    and later report dates stay. One lineage record per day is appended.
    """
    ensure_conf(spark)
    counts = counts_by_day(landing, schema_fields).select(*schemas.BUSINESS_COLUMNS)
    # Rows of one day go to one file, or to several where they are many.
    (counts.hint("rebalance", "report_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date").parquet(path))
    first, last = landing.agg(F.min(utc_date(F.col("time_created"))), F.max(utc_date(F.col("time_created")))).first()
    written = read_business(spark, path).filter(F.col("report_date").between(F.lit(first), F.lit(last)))
    days = {r.report_date: r["count"] for r in written.groupBy("report_date").count().collect()}
    sinks.append(sinks.lineage_rows(spark, "landing_files", "business_counts", "report_date", to_utc_datetime(run_ts), days), lineage_path)
