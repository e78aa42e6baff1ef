"""Business stage and trusted-layer reports, checked against DuckDB over the same tables."""

import datetime as dt

import duckdb
import pytest

from invkit import runs
from invkit.operators import changes, cleaning, files, kpi
from invkit.plans import layers
from invkit.sources.tables import read_table

ORACLES = {
    "count_per_key": kpi.COUNT_PER_KEY_SQL,
    "distinct_resources_per_key": kpi.DISTINCT_RESOURCES_PER_KEY_SQL,
    "counts_by_location": kpi.COUNTS_BY_LOCATION_SQL,
    "counts_rollup": kpi.COUNTS_ROLLUP_SQL,
    "ownership_gaps": kpi.OWNERSHIP_GAPS_SQL,
    "counts_by_team_domain": kpi.COUNTS_BY_TEAM_DOMAIN_SQL,
    "subscription_summary": kpi.SUBSCRIPTION_SUMMARY_SQL,
    "top_resource_groups": kpi.TOP_RESOURCE_GROUPS_SQL,
    "trusted_partition_stats": kpi.TRUSTED_PARTITION_STATS_SQL,
    "filter_group_keys": kpi.FILTER_GROUP_KEYS_SQL,
    "split_key_rejects": kpi.SPLIT_KEY_REJECTS_SQL,
    "build_business": kpi.BUILD_BUSINESS_SQL,
    "lineage_business": kpi.LINEAGE_BUSINESS_SQL,
    "filter_required_ids": cleaning.FILTER_REQUIRED_IDS_SQL,
    "object_versions": files.OBJECT_VERSIONS_SQL,
    "missing_export_days": files.MISSING_EXPORT_DAYS_SQL,
    "trusted_drift": changes.TRUSTED_DRIFT_SQL,
    "kpi_movement": changes.KPI_MOVEMENT_SQL,
}
TABLES = ["raw_inventory", "trusted_inventory", "trusted_previous", "landing_files", "push_envelopes", "bucket_events", "schema_fields"]


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 9)
        if isinstance(v, dt.datetime):
            v = v.replace(tzinfo=None)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, tables, name):
    got = sorted((_norm(r) for r in getattr(runs, name)(spark, tables).collect()), key=repr)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables}/{table}.parquet'")
    want = sorted((_norm(r) for r in con.execute(ORACLES[name]).fetchall()), key=repr)
    assert got == want


def test_kpi_sums_to_countable_rows(spark, tables):
    trusted = read_table(spark, tables, "trusted_inventory")
    total = kpi.count_per_key(trusted).groupBy().sum("resource_count").first()[0] or 0
    assert total == kpi.filter_group_keys(trusted).count()
    assert kpi.split_key_rejects(kpi.filter_group_keys(trusted)).count() == 0


def test_build_business_job(spark, tables, tmp_path):
    trusted = read_table(spark, tables, "trusted_inventory")
    paths = layers.LayerPaths(str(tmp_path / "b"))
    report = layers.build_business(spark, trusted, paths, "2024-02-01 10:00:00")
    out = layers.read_business(spark, paths.business)
    assert out.count() == report.rows == kpi.count_per_key(trusted).count()
    assert {r.report_date for r in out.select("report_date").distinct().collect()} <= {dt.date(2024, 2, 1)}
    assert report.dead_letter_rows == kpi.split_key_rejects(trusted).count()


def test_count_per_key_plan_has_one_exchange(spark, tables):
    plan = kpi.count_per_key(read_table(spark, tables, "trusted_inventory"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1


def test_filters_reach_the_scan(spark, tables):
    df = cleaning.filter_required_ids(read_table(spark, tables, "raw_inventory"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id)" in plan or "IsNotNull(id)" in plan
    trusted_plan = cleaning.trusted_rows(read_table(spark, tables, "raw_inventory"), "2024-02-01 00:00:00")
    text = trusted_plan._jdf.queryExecution().executedPlan().toString()
    # No Python evaluation and no keyed shuffle.
    assert "EvalPython" not in text
    assert "hashpartitioning" not in text and "rangepartitioning" not in text


def test_business_rerun_is_identical_and_lineage_accumulates(spark, tables, tmp_path):
    trusted = read_table(spark, tables, "trusted_inventory")
    paths = layers.LayerPaths(str(tmp_path / "again"))
    layers.build_business(spark, trusted, paths, "2024-02-01 10:00:00")
    first = sorted(map(tuple, layers.read_business(spark, paths.business).collect()), key=repr)
    layers.build_business(spark, trusted, paths, "2024-02-01 10:00:00")
    second = sorted(map(tuple, layers.read_business(spark, paths.business).collect()), key=repr)
    assert first == second
    lineage = spark.read.parquet(paths.lineage).collect()
    assert len(lineage) == (2 if first else 0)
    assert all(r.row_count == len(first) and r.tag_field == "report_date" for r in lineage)
