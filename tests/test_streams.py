"""Streams: same results as the batch jobs, and restarts add nothing twice."""

from pyspark.sql import functions as F

from invkit import schemas
from invkit.operators import cleaning, kpi
from invkit.sources.tables import read_table
from invkit.streaming import aggregates, trusted, validate
from invkit.operators import files


def test_validate_stream_equals_batch(spark, tables, tmp_path):
    landing = read_table(spark, tables, "landing_files")
    events = read_table(spark, tables, "bucket_events")
    root = str(tmp_path / "v")
    got = validate.run_validate(spark, tables, landing, root)
    want = validate.verdicts_for_events(
        events.filter(F.col("event_type") == "OBJECT_FINALIZE").dropDuplicates(["event_id"]), landing)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert validate.run_validate(spark, tables, landing, root).count() == got.count()
    verdicts = {r.generation: r.reason for r in files.validate_files(landing).collect()}
    for r in got.collect():
        assert r.reason == verdicts.get(r.generation, "download_failed")


def test_hourly_counts_equal_batch(spark, tables, tmp_path):
    events = read_table(spark, tables, "bucket_events").dropDuplicates(["event_id"])
    got = aggregates.run_events_per_hour(spark, tables, str(tmp_path / "h"))
    want = events.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("bucket", "name").alias("objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("bytes"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_running_kpi_and_incremental_trusted(spark, tables, tmp_path):
    raw = read_table(spark, tables, "raw_inventory")
    kpi_rows = aggregates.run_kpi_running(spark, tables, str(tmp_path / "k"))
    batch = kpi.count_per_key(cleaning.trusted_rows(raw, "2024-02-01 00:00:00"))
    assert sorted(map(tuple, kpi_rows.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    rows = trusted.run_trusted_incremental(spark, tables, str(tmp_path / "t"))
    cols = schemas.RAW_COLUMNS + ["webapp_linked", "subscription_short"]
    want = cleaning.trusted_rows(raw, "2024-02-01 00:00:00").select(*cols)
    assert rows.select(*cols).exceptAll(want).count() == 0 and want.exceptAll(rows.select(*cols)).count() == 0
