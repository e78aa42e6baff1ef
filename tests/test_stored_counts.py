"""Stored business counts against counting each rebuild anew."""

from collections import Counter
from datetime import date, datetime, timezone

import pytest

from invkit.operators import kpi
from invkit.plans import counts
from invkit.sources.tables import read_table


def stored(spark, root):
    return {(r.resource_group, r.type): (r.resource_count, r.report_date) for r in counts.read_counts(spark, root).collect()}


def test_merged_counts_equal_a_recount(spark, tables, tmp_path):
    old, new = (read_table(spark, tables, t) for t in ("trusted_previous", "trusted_inventory"))
    root = str(tmp_path / "counts")
    counts.store_counts(spark, old, root)
    before = stored(spark, root)
    counts.merge_rebuild(spark, old, new, root)
    after = stored(spark, root)
    assert {k: n for k, (n, _) in after.items()} == {(r.resource_group, r.type): r.resource_count for r in kpi.count_per_key(new).collect()}
    days = {min(r[0] for r in t.select("ingestion_timestamp").collect()) for t in (old, new)}
    assert len({d for _, d in after.values()}) <= len(days)
    for key, (n, day) in after.items():
        assert (day == before[key][1]) if key in before and before[key][0] == n else day > min(d for _, d in before.values())
    files = sorted(p.name for p in (tmp_path / "counts").iterdir())
    counts.merge_rebuild(spark, old, new, root)
    assert sorted(p.name for p in (tmp_path / "counts").iterdir()) == files and stored(spark, root) == after


def test_only_changed_counts_are_written(spark, tmp_path):
    def rebuild(day, keys):
        rows = [(g, t, datetime(2025, 4, day, 12, tzinfo=timezone.utc)) for g, t in keys]
        return spark.createDataFrame(rows, "resource_group string, type string, ingestion_timestamp timestamp")

    first = [("A", "x")] * 3 + [("A", "y"), ("B", "x"), ("", "x"), ("B", "")]
    second = [("A", "x")] * 2 + [("A", "y"), ("C", "x"), ("C", "x"), ("", "x")]
    root, old, new = str(tmp_path / "c"), rebuild(1, first), rebuild(2, second)
    counts.store_counts(spark, old, root)
    counts.merge_rebuild(spark, old, new, root)
    assert stored(spark, root) == {("A", "x"): (2, date(2025, 4, 2)), ("A", "y"): (1, date(2025, 4, 1)), ("C", "x"): (2, date(2025, 4, 2))}
    last = max((tmp_path / "c").glob("merged=*"), key=lambda p: int(p.name[7:]))
    written = spark.read.parquet(str(last)).collect()
    assert Counter((r.resource_group, r.type, r.resource_count) for r in written) == Counter([("A", "x", 2), ("B", "x", 0), ("C", "x", 2)])
    with pytest.raises(ValueError):
        counts.merge_rebuild(spark, old, rebuild(3, second), root)
    counts.merge_rebuild(spark, new, rebuild(3, []), root)
    assert stored(spark, root) == {}
