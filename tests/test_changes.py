"""Successive rebuilds, repeated loads and tag values, on small rows with expected results written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from invkit import runs, schemas
from invkit.operators import changes, cleaning, files
from invkit.plans import history, layers
from invkit.sources import landing as landing_source
from invkit.sources.tables import read_table

DAY = dt.datetime(2025, 4, 1)
HOUR = dt.timedelta(hours=1)


def trusted(spark, *rows, at=DAY):
    """Trusted rows from (id, group, sku) or (id, group, sku, minutes after ``at``)."""
    out = []
    for rid, group, sku, *late in rows:
        values = dict.fromkeys(schemas.RAW_COLUMNS, "") | {"id": rid, "resource_group": group, "type": "vm", "sku": sku}
        out.append((*values.values(), at + dt.timedelta(minutes=sum(late))))
    return spark.createDataFrame(out, schemas.TRUSTED_STORED_SCHEMA)


def test_drift_compares_sets_of_values(spark):
    old = trusted(spark, ("a", "G", "S1"), ("a", "G", "S2"), ("b", "G", "S1"), ("c", "G", "S1"), ("gone", "G", "S1"))
    new = trusted(spark, ("a", "G", "S2"), ("a", "G", "S1"), ("a", "G", "S1"), ("b", "H", "s1"), ("c", "G", "S1"), ("new", "G", ""))
    assert {tuple(r[:2]): r[2:] for r in map(tuple, changes.trusted_drift(old, new).collect())} == {
        ("b", "resource_group"): (["G"], ["H"]), ("b", "sku"): (["S1"], ["s1"])}
    assert changes.trusted_drift(old, old).count() == 0


def test_movement_counts_a_moved_resource_in_both_groups(spark):
    old = trusted(spark, ("a", "G", ""), ("b", "G", ""), ("x", "", ""))
    new = trusted(spark, ("a", "G", ""), ("a", "G", ""), ("b", "H", ""))
    got = {r.resource_group: tuple(r)[2:] for r in changes.kpi_movement(old, new).collect()}
    assert got == {"G": (2, 2, 0, 0, 1), "H": (0, 1, 1, 1, 0)}


def test_history_over_three_snapshots(spark, tmp_path):
    root = str(tmp_path / "history")
    days = [DAY + dt.timedelta(days=n) for n in range(3)]
    snapshots = [trusted(spark, ("a", "G", "S1"), ("a", "G", "S2", 5), ("b", "G", "S1"), at=days[0]),
                 trusted(spark, ("a", "G", "S2"), ("c", "G", "S1"), ("c", "G", "S0"), at=days[1]),
                 trusted(spark, ("a", "G", "S3"), ("b", "G", "S1"), ("c", "G", "S1"), at=days[2])]

    def versions():
        return sorted((r.id, r.sku, r.valid_from, r.valid_to or "", r.is_current) for r in history.read_history(spark, root).collect())

    assert versions() == []
    for snapshot in snapshots:
        history.merge_snapshot(spark, snapshot, root)
    want = [("a", "S2", days[0], days[2], False), ("a", "S3", days[2], "", True), ("b", "S1", days[0], days[1], False),
            ("b", "S1", days[2], "", True), ("c", "S1", days[1], "", True)]
    assert versions() == want
    for snapshot in [snapshots[2], snapshots[0], snapshots[0].limit(0)]:  # merged before, or without rows
        history.merge_snapshot(spark, snapshot, root)
    assert versions() == want


def test_current_history_holds_each_trusted_id_once(spark, tables):
    current = [r.id for r in runs.resource_history(spark, tables).filter("is_current").collect()]
    ids = {r.id for r in read_table(spark, tables, "trusted_inventory").select("id").collect()}
    assert len(current) == len(ids) and set(current) == ids


def objects(spark, *rows):
    """Landed objects from (generation, name, upload time, bytes)."""
    return spark.createDataFrame([(g, "b", name, "text/csv", len(c), at, c) for g, name, at, c in rows], schemas.LANDING_SCHEMA)


def export(**values):
    row = dict.fromkeys(schemas.RAW_COLUMNS, "x") | values
    return (",".join(row) + "\n" + ",".join(row.values()) + "\n").encode()


def test_misbound_rows_contradict_their_id(spark, tables):
    fields = read_table(spark, tables, "schema_fields")
    path = "/subscriptions/s1/resourceGroups/rg/providers/p"
    landing = objects(spark, (1, "good", DAY, export(id=path, subscription_id=" S1", resource_group="RG")),
                      (2, "swapped", DAY, export(id=path, subscription_id="rg", resource_group="s1")),
                      (3, "other id", DAY, export(id="/subscriptions//resourceGroups/rg/")),
                      (4, "rejected", DAY, export(id=path, location="")))
    assert [tuple(r) for r in files.misbound_loads(landing, fields).collect()] == [(2, 1, 1, 1, 1)]


def test_failures_by_exporter(spark, tables):
    fields = read_table(spark, tables, "schema_fields")
    good = export().replace(b"id,environment", b"ResourceID,environment")
    landing = objects(spark, (1, "a", DAY, good), (2, "b", DAY, b""), (3, "c", DAY + HOUR, export()), (4, "d", DAY, good))
    sources = spark.createDataFrame([(1, "job"), (2, "job"), (3, None), (9, "idle")], "generation long, exporter string")
    got = {r.exporter: tuple(r)[1:] for r in files.failures_by_exporter(landing, sources, fields).collect()}
    assert got == {"job": (2, 1, 1, 1, DAY), None: (2, 1, 0, 1, DAY + HOUR)}


def test_tag_values_are_kept_as_written(spark):
    rows = [("g", '{"n": 1.50, "b": true, "s": "caf\\u00e9", "z": null}'), (" G ", '{"n": 1.5, "n": 1.50, "o": {"a": 1}}'),
            (None, '{"o": {}, "n": 1e3, "s": ""}'), ("g", "[1]"), ("g", '{"n": 1} x'), ("g", None)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cleaning.tag_value_distribution(
        spark.createDataFrame(rows, "resource_group string, tags string")).collect()}
    assert got == {("n", "number", "1.50"): (2, 1), ("n", "number", "1e3"): (1, 0), ("b", "boolean", "true"): (1, 1),
                   ("s", "string", "café"): (1, 1), ("s", "string", ""): (1, 0), ("z", "null", None): (1, 1),
                   ("o", "object", None): (2, 1)}


def test_tag_values_add_up_to_key_counts(spark, tables):
    per_key = {r.tag_key: r.n for r in runs.tag_value_distribution(spark, tables).groupBy("tag_key").agg(F.sum("rows").alias("n")).collect()}
    assert per_key == {r.tag_key: r.rows for r in runs.tag_key_frequency(spark, tables).collect()}


def test_lines_end_at_every_unicode_break():
    for text in ["", "a", "a\n", "\n\na\r\n\rb", "a\x0bb\x0cc\x1cd\x1de\x1ef\x85g h ", "a\r"]:
        assert list(landing_source._lines(text)) == text.splitlines()


def test_a_large_object_arrives_in_several_frames(spark):
    n = landing_source.FRAME_RECORDS * 2 + 7
    landing = objects(spark, (1, "big", DAY, b"ResourceID\n" + b"v\n" * n), (2, "small", DAY, b"ResourceID\nv\n"))
    assert {r.generation: r.data_records for r in files.expect_non_empty(landing).collect()} == {1: n, 2: 1}


def test_trusted_files_cover_few_groups_and_reruns_replace_dead_letters(spark, tmp_path):
    groups = [f"g{n:03}" for n in range(400)]
    values = dict.fromkeys(schemas.RAW_COLUMNS, "x")
    rows = [tuple((values | {"resource_group": g, "id": str(i), "tags": "[]" if i == 0 and g == "g000" else ""}).values())
            for i in range(20) for g in groups]
    raw = spark.createDataFrame(rows, schemas.RAW_SCHEMA)
    paths = layers.LayerPaths(str(tmp_path / "layers"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            layers.build_trusted(spark, raw, paths, "2025-04-01 00:00:00")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    per_file = layers.read_trusted(spark, paths.trusted).groupBy(F.input_file_name()).agg(
        F.count_distinct("resource_group").alias("n")).collect()
    assert len(per_file) > 1 and sum(r.n for r in per_file) <= len(groups) + len(per_file)
    assert spark.read.option("recursiveFileLookup", "true").text(paths.dead_letters).count() == 1
