"""Ready-to-run jobs over a folder of inventory tables.

Each function takes a session and the folder holding the tables
(``raw_inventory``, ``trusted_inventory``, ``landing_files``, ``push_envelopes``,
``bucket_events``, ``schema_fields``) and returns the job's result as a
DataFrame. Jobs that write tables put them in a fresh folder under the
warehouse (conf ``invkit.warehouse.dir``, else under ``spark.checkpoint.dir``).
Jobs that need a run time read conf ``invkit.run_ts``, else a pinned instant,
so reruns are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invkit import schemas
from invkit.operators import anomalies, changes, cleaning, dependencies, files, kpi, notifications, pieces, profiling
from invkit.plans import backfill, catalog, counts, history, layers, loading, salvage, sinks
from invkit.functions.jsontext import with_tag_flags
from invkit.session import ensure_conf, fresh_dir, run_ts_of
from invkit.sources.landing import csv_records
from invkit.sources.tables import read_table, table_path
from invkit.streaming import aggregates, ingest, repairs, trusted, uploads, validate


def _raw(spark, d):
    ensure_conf(spark)
    return read_table(spark, d, "raw_inventory")


def _trusted(spark, d):
    ensure_conf(spark)
    return read_table(spark, d, "trusted_inventory")


# ---- raw to trusted -------------------------------------------------------

def filter_required_ids(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows that carry an id, a subscription id and a resource group (tested before any trimming)."""
    return cleaning.filter_required_ids(_raw(spark, d))


def split_clean_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows the trusted rebuild sends to dead letters: a required text missing, or tags it must reject."""
    return cleaning.split_clean_rejects(_raw(spark, d))


def standardize(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows that can be cleaned, with every column's trim, case and default rule applied."""
    raw = _raw(spark, d)
    eligible = cleaning.filter_required_ids(raw).filter(
        F.col("resource_name").isNotNull() & F.col("location").isNotNull() & F.col("type").isNotNull())
    return cleaning.standardize(eligible)


def tag_flag(spark: SparkSession, d: str) -> DataFrame:
    """Per distinct tags text: whether it marks a resource as web-app linked, and whether it is rejected."""
    return cleaning.tag_flags(_raw(spark, d))


def tag_key_frequency(spark: SparkSession, d: str) -> DataFrame:
    """How many raw rows use each top-level tag key, and how many give it a string value."""
    return cleaning.tag_key_frequency(_raw(spark, d))


def tag_value_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows and resource groups per tag key and value."""
    return cleaning.tag_value_distribution(_raw(spark, d))


def dead_letter_reasons(spark: SparkSession, d: str) -> DataFrame:
    """Dead letters of the trusted rebuild counted per cleaned resource group and first cause."""
    return cleaning.dead_letter_reasons(_raw(spark, d))


def write_dead_letters(spark: SparkSession, d: str) -> DataFrame:
    """Write the trusted stage's dead letters as JSON lines and return the lines written."""
    root = fresh_dir(spark, "dead_letters")
    path = sinks.write_dead_letters(cleaning.split_clean_rejects(_raw(spark, d)), root, "trusted", "adhoc")
    return spark.read.text(path).withColumnRenamed("value", "line")


def _trusted_run(spark: SparkSession, d: str):
    paths = layers.LayerPaths(fresh_dir(spark, "layers"))
    report = layers.build_trusted(spark, _raw(spark, d), paths, run_ts_of(spark))
    return paths, report


def build_trusted(spark: SparkSession, d: str) -> DataFrame:
    """Rebuild the trusted layer from raw (with dead letters and lineage) and return its rows."""
    paths, _ = _trusted_run(spark, d)
    return layers.read_trusted(spark, paths.trusted)


def lineage_trusted(spark: SparkSession, d: str) -> DataFrame:
    """Rebuild the trusted layer and return the lineage records that run appended."""
    _, report = _trusted_run(spark, d)
    return report.lineage


def bad_row_metrics(spark: SparkSession, d: str) -> DataFrame:
    """Rows each stage sends to its dead letters."""
    trusted_bad = cleaning.split_clean_rejects(_raw(spark, d)).select(
        F.lit("trusted").alias("stage"), F.count(F.lit(1)).alias("bad_rows"))
    # The business stage checks keys after its own key filter, so its count is 0 by construction.
    business_bad = kpi.split_key_rejects(kpi.filter_group_keys(_trusted(spark, d))).select(
        F.lit("business").alias("stage"), F.count(F.lit(1)).alias("bad_rows"))
    return trusted_bad.unionByName(business_bad)


def raw_trusted_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Account for every raw row of a trusted rebuild: dropped, dead-lettered or kept."""
    raw = with_tag_flags(_raw(spark, d))
    kept = cleaning.has_required_ids()
    reject = cleaning.is_clean_reject()
    trusted = kept & ~reject
    rg = F.upper(cleaning.strip_ws("resource_group"))
    ty = F.lower(cleaning.strip_ws("type"))
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~kept).alias("dropped_rows"),
        F.count_if(kept & reject).alias("dead_letter_rows"),
        F.count_if(trusted).alias("trusted_rows"),
        F.count_if(trusted & F.col("_tags_linked")).alias("linked_rows"),
        F.count_if(trusted & (rg != F.lit("")) & (ty != F.lit(""))).alias("countable_rows"),
    )


def webapp_linked_share(spark: SparkSession, d: str) -> DataFrame:
    """Per cleaned resource group: resources and how many of them are web-app linked."""
    rows = cleaning.trusted_rows(_raw(spark, d), run_ts_of(spark))
    return (rows.filter(F.col("resource_group") != F.lit("")).groupBy("resource_group")
            .agg(F.count(F.lit(1)).alias("resource_count"), F.count_if("webapp_linked").alias("linked_count"))
            .withColumn("linked_share", F.col("linked_count") / F.col("resource_count")))


# ---- trusted to business --------------------------------------------------

def filter_group_keys(spark: SparkSession, d: str) -> DataFrame:
    """Trusted rows that have both a resource group and a type."""
    return kpi.filter_group_keys(_trusted(spark, d))


def split_key_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Trusted rows missing a resource group or a type (the business stage's dead letters)."""
    return kpi.split_key_rejects(_trusted(spark, d))


def count_per_key(spark: SparkSession, d: str) -> DataFrame:
    """The KPI: trusted resources per resource group and type."""
    return kpi.count_per_key(_trusted(spark, d))


def _business_run(spark: SparkSession, d: str):
    paths = layers.LayerPaths(fresh_dir(spark, "layers"))
    report = layers.build_business(spark, _trusted(spark, d), paths, run_ts_of(spark))
    return paths, report


def build_business(spark: SparkSession, d: str) -> DataFrame:
    """Rebuild the business KPI table from trusted (with dead letters and lineage) and return its rows."""
    paths, _ = _business_run(spark, d)
    return layers.read_business(spark, paths.business)


def lineage_business(spark: SparkSession, d: str) -> DataFrame:
    """Rebuild the business table and return the lineage records that run appended."""
    _, report = _business_run(spark, d)
    return report.lineage


def inventory_refresh(spark: SparkSession, d: str) -> DataFrame:
    """Daily refresh: require raw, rebuild trusted then business with one run time; return business rows."""
    ensure_conf(spark)
    paths = layers.LayerPaths(fresh_dir(spark, "layers"))
    layers.inventory_refresh(spark, table_path(spark, d, "raw_inventory"), paths, run_ts_of(spark))
    return layers.read_business(spark, paths.business)


def distinct_resources_per_key(spark: SparkSession, d: str) -> DataFrame:
    """Per group and type: rows, distinct resource ids and repeated loads."""
    return kpi.distinct_resources_per_key(_trusted(spark, d))


def counts_by_location(spark: SparkSession, d: str) -> DataFrame:
    """Trusted resources per location and type, with each location's share of the type."""
    return kpi.counts_by_location(_trusted(spark, d))


def counts_rollup(spark: SparkSession, d: str) -> DataFrame:
    """Resource counts by subscription prefix, group and type, with subtotals and a grand total."""
    return kpi.counts_rollup(_trusted(spark, d))


def ownership_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Per resource group: resources lacking an owner, an environment or a team."""
    return kpi.ownership_gaps(_trusted(spark, d))


def counts_by_team_domain(spark: SparkSession, d: str) -> DataFrame:
    """Per owning domain and team: resources and the groups and types they span."""
    return kpi.counts_by_team_domain(_trusted(spark, d))


def subscription_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per subscription: rows, distinct resources, groups, types, locations and ingestion span."""
    return kpi.subscription_summary(_trusted(spark, d))


def top_resource_groups(spark: SparkSession, d: str) -> DataFrame:
    """The ten resource groups with the most trusted resources."""
    return kpi.top_resource_groups(_trusted(spark, d))


def trusted_partition_stats(spark: SparkSession, d: str) -> DataFrame:
    """Rows per ingestion day of the trusted layer."""
    return kpi.trusted_partition_stats(_trusted(spark, d))


# ---- successive trusted rebuilds --------------------------------------------

def _previous(spark, d):
    ensure_conf(spark)
    return read_table(spark, d, "trusted_previous")


def trusted_drift(spark: SparkSession, d: str) -> DataFrame:
    """Per resource: the columns whose values differ between the last two trusted rebuilds."""
    return changes.trusted_drift(_previous(spark, d), _trusted(spark, d))


def kpi_movement(spark: SparkSession, d: str) -> DataFrame:
    """Per group and type: how its count moved between the last two trusted rebuilds, and why."""
    return changes.kpi_movement(_previous(spark, d), _trusted(spark, d))


def resource_history(spark: SparkSession, d: str) -> DataFrame:
    """Merge the last two trusted rebuilds into a fresh history table and return every version in it."""
    root = fresh_dir(spark, "resource_history")
    for snapshot in (_previous(spark, d), _trusted(spark, d)):
        history.merge_snapshot(spark, snapshot, root)
    return history.read_history(spark, root)


def business_merge(spark: SparkSession, d: str) -> DataFrame:
    """Store the business counts of the last but one trusted rebuild, merge in what the last one changed, and return them."""
    root, previous = fresh_dir(spark, "stored_counts"), _previous(spark, d)
    counts.store_counts(spark, previous, root)
    counts.merge_rebuild(spark, previous, _trusted(spark, d), root)
    return counts.read_counts(spark, root)


# ---- landed objects ---------------------------------------------------------

def _landing(spark, d):
    ensure_conf(spark)
    return read_table(spark, d, "landing_files")


def _schema_fields(spark, d):
    return read_table(spark, d, "schema_fields")


def csv_scan(spark: SparkSession, d: str) -> DataFrame:
    """Every landed CSV object as records of string fields, numbered per object."""
    return csv_records(_landing(spark, d))


def csv_scan_inferred(spark: SparkSession, d: str) -> DataFrame:
    """Per landed export and column: the type a profiling read infers and its missing cells."""
    return files.csv_scan_inferred(_landing(spark, d))


def expect_non_empty(spark: SparkSession, d: str) -> DataFrame:
    """Per landed object: data records after the header, and whether there are any."""
    return files.expect_non_empty(_landing(spark, d))


def expect_not_null(spark: SparkSession, d: str) -> DataFrame:
    """Per landed export with data: whether ResourceID is in the header and never missing."""
    return files.expect_not_null(_landing(spark, d))


def validate_files(spark: SparkSession, d: str) -> DataFrame:
    """Validate every landed object and append one validation event per object, partitioned by status."""
    verdicts = files.validate_files(_landing(spark, d))
    sinks.append(files.validation_events(verdicts), fresh_dir(spark, "validation_events"), ["status"])
    return verdicts


def normalize_headers(spark: SparkSession, d: str) -> DataFrame:
    """Each landed export's header names with the snake_case names a load writes."""
    return files.normalize_headers(_landing(spark, d))


def header_layouts(spark: SparkSession, d: str) -> DataFrame:
    """Distinct header lines among landed exports and whether they bind to raw correctly."""
    return files.header_layouts(_landing(spark, d))


def profile_files(spark: SparkSession, d: str) -> DataFrame:
    """Per landed export: records, exact duplicates, all-empty records and missing cells."""
    return files.profile_files(_landing(spark, d))


def rows_loaded(spark: SparkSession, d: str) -> DataFrame:
    """Per landed object a load accepts: the raw rows it appends."""
    return files.rows_loaded(_landing(spark, d), _schema_fields(spark, d))


def load_rejections(spark: SparkSession, d: str) -> DataFrame:
    """Per landed object a load rejects: the first rule it breaks and where."""
    return files.load_rejections(_landing(spark, d), _schema_fields(spark, d))


def load_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Per landed object: the validator's verdict beside the loader's outcome."""
    return files.load_reconciliation(_landing(spark, d), _schema_fields(spark, d))


def failures_by_exporter(spark: SparkSession, d: str) -> DataFrame:
    """Per exporter: landed objects, and how many failed validation or loading."""
    return files.failures_by_exporter(_landing(spark, d), read_table(spark, d, "object_sources"), _schema_fields(spark, d))


def misbound_loads(spark: SparkSession, d: str) -> DataFrame:
    """Accepted exports whose values went into the wrong raw columns."""
    return files.misbound_loads(_landing(spark, d), _schema_fields(spark, d))


def split_large_exports(spark: SparkSession, d: str) -> DataFrame:
    """Write every landed export as pieces that can be loaded side by side; return where each piece lies in its export."""
    root = fresh_dir(spark, "export_pieces")
    cuts = pieces.split_pieces(_landing(spark, d))
    cuts.write.parquet(f"{root}/cuts")
    cuts = spark.read.schema(cuts.schema).parquet(f"{root}/cuts")
    pieces.piece_objects(_landing(spark, d), cuts).write.parquet(f"{root}/objects")
    return cuts.drop("header_offset", "header_length")


def unusual_exports(spark: SparkSession, d: str) -> DataFrame:
    """Accepted exports beside the sizes that their exporter usually sends."""
    return anomalies.unusual_exports(_landing(spark, d), read_table(spark, d, "object_sources"), _schema_fields(spark, d))


def column_order_proposals(spark: SparkSession, d: str) -> DataFrame:
    """A better column order for accepted exports whose values belong in other raw columns."""
    return anomalies.column_order_proposals(_landing(spark, d), _schema_fields(spark, d), _raw(spark, d))


def object_versions(spark: SparkSession, d: str) -> DataFrame:
    """Landed object names with more than one version, in order, and whether the bytes changed."""
    return files.object_versions(_landing(spark, d))


def missing_export_days(spark: SparkSession, d: str) -> DataFrame:
    """Days without any inventory export between the first and the last one."""
    return files.missing_export_days(_landing(spark, d))


def daily_landing_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per upload day: objects, bytes, validation passes, accepted loads and rows added."""
    return files.daily_landing_summary(_landing(spark, d), _schema_fields(spark, d))


def approx_file_size_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Per content type: approximate size and record-count percentiles of landed objects."""
    return files.approx_file_size_quantiles(_landing(spark, d))


def csv_load_append(spark: SparkSession, d: str) -> DataFrame:
    """Load every landed export into a fresh raw table and return the rows appended."""
    paths = layers.LayerPaths(fresh_dir(spark, "layers"))
    loading.csv_load_append(spark, _landing(spark, d), _schema_fields(spark, d), paths.raw, paths.load_events)
    return spark.read.schema(schemas.RAW_SCHEMA).parquet(paths.raw)


def daily_cycle(spark: SparkSession, d: str) -> DataFrame:
    """One day end to end: load landed exports, then rebuild trusted and business; return business rows."""
    paths = layers.LayerPaths(fresh_dir(spark, "layers"))
    loading.daily_cycle(spark, _raw(spark, d), _landing(spark, d), _schema_fields(spark, d), paths, run_ts_of(spark))
    return layers.read_business(spark, paths.business)


def salvage_rejected_exports(spark: SparkSession, d: str) -> DataFrame:
    """Save the good records of exports that a load rejects whole, and set the bad ones aside with the rule they break."""
    ensure_conf(spark)
    root = fresh_dir(spark, "salvaged")
    salvage.salvage_rejected(spark, _landing(spark, d), _schema_fields(spark, d), root)
    return salvage.read_salvaged(spark, root)


def business_backfill(spark: SparkSession, d: str) -> DataFrame:
    """Rebuild the business counts of every past day from the exports landed by then."""
    paths = layers.LayerPaths(fresh_dir(spark, "layers"))
    backfill.backfill_business(spark, _landing(spark, d), _schema_fields(spark, d), paths.business, paths.lineage, run_ts_of(spark))
    return layers.read_business(spark, paths.business).select("report_date", *schemas.KPI_KEYS, "resource_count")


# ---- raw layer quality ----------------------------------------------------------

def profile_table(spark: SparkSession, d: str) -> DataFrame:
    """Rows, exact duplicates, all-NULL rows and NULL cells of the raw layer."""
    return profiling.profile_table(_raw(spark, d))


def whitespace_anomalies(spark: SparkSession, d: str) -> DataFrame:
    """Per raw column: NULLs, padded values, blank values and case-variant values."""
    return profiling.whitespace_anomalies(_raw(spark, d))


def key_case_variants(spark: SparkSession, d: str) -> DataFrame:
    """Group and type values that reach raw under several spellings and merge once cleaned."""
    return profiling.key_case_variants(_raw(spark, d))


def duplicate_resource_ids(spark: SparkSession, d: str) -> DataFrame:
    """Resource ids on more than one raw row, and whether those rows disagree."""
    return profiling.duplicate_resource_ids(_raw(spark, d))


def enforce_schema(spark: SparkSession, d: str) -> DataFrame:
    """The raw layer checked against its declared schema, field by field."""
    ensure_conf(spark)
    stored = spark.read.parquet(table_path(spark, d, "raw_inventory"))  # with the columns its files really have
    return profiling.enforce_schema(stored, _schema_fields(spark, d))


def approx_distinct_ids(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows with sketch estimates of distinct resources and subscriptions."""
    return profiling.approx_distinct_ids(_raw(spark, d))


def approx_distinct_resources_per_group(spark: SparkSession, d: str) -> DataFrame:
    """Per cleaned resource group: estimated distinct resources and exact rows."""
    return profiling.approx_distinct_resources_per_group(_raw(spark, d))


def approx_heavy_groups(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned resource groups holding at least one percent of raw rows."""
    return profiling.approx_heavy_groups(_raw(spark, d))


def column_dependencies(spark: SparkSession, d: str) -> DataFrame:
    """Columns of the cleaned raw layer that determine others; the rows that break such a rule are written beside."""
    root, columns = fresh_dir(spark, "column_dependencies"), schemas.RAW_COLUMNS
    merged = dependencies.merged_rows(cleaning.trusted_rows(_raw(spark, d), run_ts_of(spark)), columns)
    merged.write.parquet(f"{root}/merged_rows")
    merged = spark.read.schema(merged.schema).parquet(f"{root}/merged_rows")
    found = dependencies.column_dependencies(merged, columns)
    if found:
        dependencies.breaking_rows(merged, columns, list(found)).write.parquet(f"{root}/breaking_rows")
    rows = [([columns[a] for a in r.determinant], columns[r.dependent], *counts) for r, counts in found.items()]
    return spark.createDataFrame(rows, "determinant array<string>, dependent string, shared_rows long, violations long")


def name_typos(spark: SparkSession, d: str) -> DataFrame:
    """Resources of one group whose names differ by a single typing error."""
    return anomalies.name_typos(cleaning.trusted_rows(_raw(spark, d), run_ts_of(spark)))


# ---- notifications ------------------------------------------------------------

def _envelopes(spark, d):
    ensure_conf(spark)
    return read_table(spark, d, "push_envelopes")


def _events(spark, d):
    ensure_conf(spark)
    return read_table(spark, d, "bucket_events")


def decode_notifications(spark: SparkSession, d: str) -> DataFrame:
    """Per push delivery: the bucket and object it names, or why it cannot be decoded."""
    return notifications.decode_notifications(_envelopes(spark, d))


def dedup_notifications(spark: SparkSession, d: str) -> DataFrame:
    """One row per message id, from its first delivery."""
    return notifications.dedup_notifications(_envelopes(spark, d))


def delivery_delays(spark: SparkSession, d: str) -> DataFrame:
    """Per delivery: delay after publication, lateness and whether it repeats an earlier one."""
    return notifications.delivery_delays(_envelopes(spark, d)).drop("publish_time")


def approx_delivery_delay_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Per publication day: deliveries and approximate delay percentiles."""
    return notifications.approx_delivery_delay_quantiles(_envelopes(spark, d))


def orphan_notifications(spark: SparkSession, d: str) -> DataFrame:
    """Notifications and finalize events naming objects the bucket never held."""
    return notifications.orphan_notifications(_envelopes(spark, d), _events(spark, d), _landing(spark, d))


def latest_object_state(spark: SparkSession, d: str) -> DataFrame:
    """Merge bucket events into a persistent object catalog and return its current state."""
    return catalog.merge_events(spark, _events(spark, d), fresh_dir(spark, "object_catalog"))


def load_events(spark: SparkSession, d: str) -> DataFrame:
    """The loader's event per push delivery: rows loaded, or an error code."""
    outcomes = notifications.delivery_outcomes(_envelopes(spark, d), _landing(spark, d), _schema_fields(spark, d))
    return notifications.load_events(outcomes)


def load_event_history(spark: SparkSession, d: str) -> DataFrame:
    """Per object name: every load attempt in order, with the rows added so far."""
    outcomes = notifications.delivery_outcomes(_envelopes(spark, d), _landing(spark, d), _schema_fields(spark, d))
    path = fresh_dir(spark, "load_outcomes")
    outcomes.write.parquet(path)
    return notifications.load_event_history(spark.read.schema(outcomes.schema).parquet(path))


# ---- streams ------------------------------------------------------------------

def stream_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Streaming loader over push deliveries; return one outcome per delivery."""
    paths = ingest.IngestPaths(fresh_dir(spark, "stream_ingest"))
    out = ingest.run_ingest(spark, d, _landing(spark, d), _schema_fields(spark, d), paths)
    return out.select("delivery_id", "status", "bucket", "name", "rows")


def gated_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Streaming loader that validates each object first; return one outcome per delivery."""
    paths = ingest.IngestPaths(fresh_dir(spark, "gated_ingest"))
    out = ingest.run_ingest(spark, d, _landing(spark, d), _schema_fields(spark, d), paths, gated=True)
    return out.select("delivery_id", "status", "reason", "bucket", "name", "rows")


def stream_dedup_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Streaming loader processing each message id once; return the processed deliveries."""
    paths = ingest.IngestPaths(fresh_dir(spark, "stream_dedup_ingest"))
    out = ingest.run_ingest(spark, d, _landing(spark, d), _schema_fields(spark, d), paths, dedup=True)
    return out.select("message_id", "delivery_id", "status", "bucket", "name", "rows")


def stream_validate(spark: SparkSession, d: str) -> DataFrame:
    """Streaming validator over finalize events; return one verdict per event."""
    return validate.run_validate(spark, d, _landing(spark, d), fresh_dir(spark, "stream_validate"))


def events_per_hour(spark: SparkSession, d: str) -> DataFrame:
    """Hourly bucket-event counts computed on the stream; return the final counts."""
    ensure_conf(spark)
    return aggregates.run_events_per_hour(spark, d, fresh_dir(spark, "events_per_hour"))


def stream_kpi_running(spark: SparkSession, d: str) -> DataFrame:
    """Running KPI counts updated as raw rows stream in; return the final counts."""
    ensure_conf(spark)
    return aggregates.run_kpi_running(spark, d, fresh_dir(spark, "stream_kpi_running"))


def stream_trusted_incremental(spark: SparkSession, d: str) -> DataFrame:
    """Clean raw rows as they stream in; return the trusted rows appended."""
    ensure_conf(spark)
    return trusted.run_trusted_incremental(spark, d, fresh_dir(spark, "stream_trusted"))


def unannounced_uploads(spark: SparkSession, d: str) -> DataFrame:
    """Follow uploads and notifications as streams; return the uploads that none announced within a day."""
    ensure_conf(spark)
    return uploads.run_unannounced(spark, d, fresh_dir(spark, "unannounced_uploads"))


def unrepaired_loads(spark: SparkSession, d: str) -> DataFrame:
    """Follow the loader's outcomes as a stream; return the failures that no load repaired within an hour."""
    return repairs.run_repairs(spark, d, _landing(spark, d), _schema_fields(spark, d), fresh_dir(spark, "unrepaired_loads"))


def upload_bursts(spark: SparkSession, d: str) -> DataFrame:
    """Follow uploads as a stream; return the bursts that they came in."""
    ensure_conf(spark)
    return uploads.run_bursts(spark, d, fresh_dir(spark, "upload_bursts"))
