"""The daily rebuilds: raw to trusted, trusted to business, and the refresh that chains them."""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invkit import schemas
from invkit.operators import cleaning, kpi
from invkit.plans import sinks
from invkit.session import ensure_conf, to_utc_datetime
from invkit.sources.tables import table_exists

TRUSTED_READ_SCHEMA = T.StructType(
    schemas.TRUSTED_STORED_SCHEMA.fields + [
        T.StructField("webapp_linked", T.BooleanType()),
        T.StructField("subscription_short", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
    ])

BUSINESS_READ_SCHEMA = T.StructType([
    T.StructField("resource_group", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("resource_count", T.LongType()),
    T.StructField("report_date", T.DateType()),
])

TRUSTED_REQUIRED = schemas.RAW_REQUIRED + ["ingestion_timestamp"]
BUSINESS_REQUIRED = schemas.BUSINESS_COLUMNS


@dataclasses.dataclass
class LayerPaths:
    """Where one deployment keeps its tables."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_inventory"

    @property
    def trusted(self) -> str:
        return f"{self.root}/trusted_inventory"

    @property
    def business(self) -> str:
        return f"{self.root}/business_counts"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def lineage(self) -> str:
        return f"{self.root}/lineage"

    @property
    def load_events(self) -> str:
        return f"{self.root}/load_events"

    @property
    def validation_events(self) -> str:
        return f"{self.root}/validation_events"


@dataclasses.dataclass
class RunReport:
    """What one rebuild wrote: row counts, dead letters and its lineage records."""

    stage: str
    run_id: str
    rows: int
    dead_letter_rows: int
    dead_letter_path: str
    lineage: DataFrame


def _run_id(run_ts: _dt.datetime) -> str:
    """Names a run by its time, so that a rerun replaces its own dead letters."""
    return run_ts.strftime("%Y%m%dT%H%M%S%f")


def read_trusted(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRUSTED_READ_SCHEMA).parquet(path).select(*schemas.TRUSTED_COLUMNS)


def read_business(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BUSINESS_READ_SCHEMA).parquet(path).select(*schemas.BUSINESS_COLUMNS)


def build_trusted(spark: SparkSession, raw: DataFrame, paths: LayerPaths, run_ts=None) -> RunReport:
    """Rebuild the trusted layer from raw.

    Rows failing the id filter are dropped; rows that cannot be cleaned are
    written, unmodified, as JSON-line dead letters; every other row is cleaned,
    enriched and written to the day-partitioned trusted table, which is
    replaced as a whole. Required columns are checked before the table is
    touched. Rows are range-partitioned by cleaned group and type, so each file
    covers few groups; a hash of the row and its origin splits a large group over several
    tasks. That happens before the tags are parsed, as the pass that samples
    the ranges would otherwise parse them too. One lineage record per written
    day is appended. Rerunning with the same ``run_ts`` writes the same table.
    """
    ensure_conf(spark)
    when = to_utc_datetime(run_ts)
    run_id = _run_id(when)

    # One pass writes the dead letters and, in the same scan, counts kept rows
    # that would put a NULL into a REQUIRED trusted column, so the table is
    # checked before it is touched without an extra pass over raw.
    flagged = cleaning.flagged_rows(raw)
    reject = cleaning.is_clean_reject()
    cleaned = dict(zip(schemas.RAW_COLUMNS, cleaning.standard_columns()))
    required_null = F.lit(False)
    for c in schemas.RAW_REQUIRED:
        required_null = required_null | cleaned[c].isNull()
    dl_obs = Observation("trusted_dead_letters")
    watched = flagged.observe(dl_obs, F.count_if(reject).alias("rows"),
                              F.count_if(~reject & required_null).alias("required_nulls"))
    rejects = watched.filter(cleaning.flags_ready() & reject).select(*schemas.RAW_COLUMNS)
    dl_path = sinks.write_dead_letters(rejects, paths.dead_letters, "trusted", run_id)
    if int(dl_obs.get["required_nulls"]):
        raise sinks.RequiredFieldError(f"{dl_obs.get['required_nulls']} trusted rows would hold NULL in REQUIRED columns")

    cleaned_keys = [cleaned[c] for c in schemas.KPI_KEYS]
    clustered = cleaning.filter_required_ids(raw).repartitionByRange(*cleaned_keys, F.xxhash64(*schemas.RAW_COLUMNS),
                                                                   F.spark_partition_id())
    guarded = sinks.guard_required(cleaning.trusted_rows(clustered, when), TRUSTED_REQUIRED)
    written = sinks.write_sorted(guarded, paths.trusted, "ingestion_date", schemas.KPI_KEYS)

    lineage = sinks.lineage_rows(spark, "raw_inventory", "trusted_inventory", "processed_date", when,
                                 {when.date(): written})
    sinks.append(lineage, paths.lineage)
    return RunReport("trusted", run_id, written, int(dl_obs.get["rows"]), dl_path, lineage)


def build_business(spark: SparkSession, trusted: DataFrame, paths: LayerPaths, run_ts=None) -> RunReport:
    """Rebuild the business KPI table from trusted rows.

    Rows with an empty group key are written as dead letters (checked on the
    unfiltered input); the rest are counted per (resource_group, type) and the
    table, partitioned by report_date, is replaced. One lineage record per
    report date is appended, counting business rows.
    """
    ensure_conf(spark)
    when = to_utc_datetime(run_ts)
    run_id = _run_id(when)

    rejects = kpi.split_key_rejects(trusted).select(*schemas.RAW_COLUMNS)
    dl_obs = Observation("business_dead_letters")
    dl_path = sinks.write_dead_letters(rejects.observe(dl_obs, F.count(F.lit(1)).alias("rows")),
                                       paths.dead_letters, "business", run_id)

    counts = kpi.business_rows(trusted, when)
    # Counts exist only for rows with both keys, so no NULL can reach a REQUIRED column.
    guarded = sinks.guard_required(counts, BUSINESS_REQUIRED)
    # The aggregate is already hash-partitioned by its keys; sorting within
    # partitions clusters the files without another shuffle.
    written = sinks.write_sorted(guarded, paths.business, "report_date", schemas.KPI_KEYS)

    lineage = sinks.lineage_rows(spark, "trusted_inventory", "business_counts", "report_date", when,
                                 {when.date(): written})
    sinks.append(lineage, paths.lineage)
    return RunReport("business", run_id, written, int(dl_obs.get["rows"]), dl_path, lineage)


class RawTableMissing(FileNotFoundError):
    pass


def inventory_refresh(spark: SparkSession, raw_path: str, paths: LayerPaths, run_ts=None) -> tuple[RunReport, RunReport]:
    """Daily entry point: require the raw table, then rebuild trusted and business with one run time."""
    if not table_exists(spark, raw_path):
        raise RawTableMissing(f"raw table not found: {raw_path}")
    when = to_utc_datetime(run_ts)
    raw = spark.read.schema(schemas.RAW_SCHEMA).parquet(raw_path)
    trusted_report = build_trusted(spark, raw, paths, when)
    business_report = build_business(spark, read_trusted(spark, paths.trusted), paths, when)
    return trusted_report, business_report
