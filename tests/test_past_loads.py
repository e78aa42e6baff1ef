"""Salvaged records and rebuilt business counts of past days, against plain Python."""

from collections import Counter
from datetime import datetime, timedelta, timezone

from invkit import schemas
from invkit.plans import backfill, salvage
from invkit.plans.layers import read_business
from invkit.sources.tables import read_table

import brute


def inputs(spark, tables):
    return read_table(spark, tables, "landing_files"), read_table(spark, tables, "schema_fields")


def fault(fields):
    if len(fields) != 19:
        return "field_count"
    if any(c in f for f in fields for c in "\r\n"):
        return "quoted_line_break"
    return "required_empty" if "" in [fields[i] for i in (0, 1, 2, 3, 4, 7)] else None


def test_salvaged_records(spark, tables, tmp_path):
    landing, fields = inputs(spark, tables)
    root = str(tmp_path / "salvaged")
    want = []
    for r in landing.collect():
        if brute.load_verdict(bytes(r.content))[0] in ("field_count", "quoted_line_break", "required_empty"):
            for no, record in enumerate(brute.csv_records(bytes(r.content))[1:], 2):
                reason = fault(record)
                bound = [None if reason or (v == "" and i not in (0, 1, 2, 3, 4, 7)) else v for i, v in enumerate((record + [None] * 19)[:19])]
                want.append((r.generation, no, reason, *bound))
    half = landing.filter("generation % 2 = 0")
    for given in (half, landing, landing):  # the later runs find exports that are done
        salvage.salvage_rejected(spark, given, fields, root)
    got = salvage.read_salvaged(spark, root).collect()
    assert want and Counter(map(tuple, got)) == Counter(want)
    raw = spark.createDataFrame([], schemas.RAW_SCHEMA)
    assert salvage.with_salvaged(raw, root).count() == sum(w[2] is None for w in want)


def test_counts_of_past_days(spark, tables, tmp_path):
    landing, fields = inputs(spark, tables)
    added, days = {}, set()
    for r in landing.select("time_created", "content").collect():
        day = r.time_created.astimezone(timezone.utc).date()
        days.add(day)
        for row in brute.load_verdict(bytes(r.content))[1] or []:
            kind, clean = brute.route(dict(zip(schemas.RAW_COLUMNS, row)))
            if kind == "kept" and clean["resource_group"] and clean["type"]:
                added.setdefault(day, Counter())[clean["resource_group"], clean["type"]] += 1
    want, total, day = {}, Counter(), min(days)
    while day <= max(days):
        total += added.get(day, Counter())
        want |= {(day, *pair): n for pair, n in total.items()}
        day += timedelta(days=1)
    path, lineage = str(tmp_path / "business"), str(tmp_path / "lineage")
    for _ in range(2):
        backfill.backfill_business(spark, landing, fields, path, lineage, "2025-07-01 00:00:00")
    got = read_business(spark, path).collect()
    assert len(got) == len(want) and {(r.report_date, r.resource_group, r.type): r.resource_count for r in got} == want
    assert spark.read.parquet(lineage).count() == 2 * len({d for d, *_ in want})


def test_nothing_landed(spark, data_root, tmp_path):
    fields = read_table(spark, f"{data_root}/sf0.001", "schema_fields")
    none = spark.createDataFrame([], "generation long, bucket string, name string, content_type string, size_bytes long, time_created timestamp, content binary")
    salvage.salvage_rejected(spark, none, fields, str(tmp_path / "s"))
    assert backfill.counts_by_day(none, fields).count() == 0
