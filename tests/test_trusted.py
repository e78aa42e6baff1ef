"""Raw to trusted: routing, cleaning rules and the tag flag, checked against plain Python."""

import datetime as dt
import json

from pyspark.sql import functions as F

from invkit import schemas
from invkit.operators import cleaning
from invkit.plans import layers
from invkit.sources.tables import read_table

import brute

RUN_TS = "2024-02-01 00:00:00"


def _raw_rows(spark, rows):
    full = [{c: r.get(c) for c in schemas.RAW_COLUMNS} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schemas.RAW_COLUMNS) for r in full], schemas.RAW_SCHEMA)


def _base(**over):
    row = {"subscription_id": "s1", "resource_group": "rg-a", "resource_name": "n", "location": "EastUS",
           "type": "T", "id": "/r/1", "tags": '{"WebAppLinked":"true"}'}
    row.update(over)
    return row


def test_row_routing_edge_cases(spark):
    cases = [
        (_base(id=None), "dropped"), (_base(id=""), "dropped"), (_base(subscription_id=""), "dropped"),
        (_base(resource_group=None), "dropped"), (_base(resource_name=None), "dead"),
        (_base(location=None), "dead"), (_base(type=None), "dead"), (_base(id=None, location=None), "dropped"),
        (_base(resource_group="  "), "kept"), (_base(type=" "), "kept"), (_base(resource_name=""), "kept"),
        (_base(id=" "), "kept"), (_base(resource_group=" rg-a\t"), "kept"), (_base(owner=None), "kept"),
        (_base(subscription_id=" s1"), "kept"), (_base(tags="12"), "dead"), (_base(tags='{"WebAppLinked":true}'), "dead"),
    ]
    df = _raw_rows(spark, [c for c, _ in cases])
    kept = cleaning.trusted_rows(df, RUN_TS).count()
    dead = cleaning.split_clean_rejects(df).count()
    dropped = df.count() - cleaning.filter_required_ids(df).count()
    expect = [k for _, k in cases]
    assert (kept, dead, dropped) == (expect.count("kept"), expect.count("dead"), expect.count("dropped"))
    out = {r.id: r for r in cleaning.trusted_rows(_raw_rows(spark, [_base(resource_group=" rg-a\t", id="x")]), RUN_TS).collect()}
    assert out["x"].resource_group == "RG-A" and out["x"].location == "eastus" and out["x"].type == "t"


def test_tag_flag_table(spark):
    # Made-up tag texts covering strict-JSON corner cases.
    expected = {
        '{"WebAppLinked":"true"}': (True, False), '{"WebAppLinked":"TRUE"}': (True, False),
        '{"WebAppLinked":"false","WebAppLinked":"true"}': (True, False),
        '{"WebAppLinked":"false"}': (False, False), '{"WebAppLinked":" true"}': (False, False),
        '{"webapplinked":"true"}': (False, False), "{}": (False, False), "": (False, False),
        "red,blue": (False, False), "2024 prod": (False, False), "{'WebAppLinked':'true'}": (False, False),
        '{"WebAppLinked":"true",}': (False, False), '{"WebAppLinked":"true"} x': (False, False),
        '{"WebAppLinked":true}': (False, True), '{"WebAppLinked":null}': (False, True), "[]": (False, True),
        "12": (False, True), "null": (False, True), ' \u3000{"WebAppLinked":"True"}\u00a0': (True, False),
        '"true"': (False, True), '{"a":1}, "x"': (False, False),
    }
    df = spark.createDataFrame([(t,) for t in expected] + [(None,)], "tags string")
    got = {r.tags: (r.webapp_linked, r.rejected) for r in cleaning.tag_flags(df).collect()}
    assert got.pop(None) == (False, False)
    assert got == expected
    for text, want in expected.items():
        assert brute.tag_verdict(text)[:2] == want


def test_trusted_matches_python_rules(spark, tables):
    raw = read_table(spark, tables, "raw_inventory")
    rows = [r.asDict() for r in raw.collect()]
    kept, dead = [], []
    for r in rows:
        kind, out = brute.route(r)
        if kind == "kept":
            kept.append(tuple(out[c] for c in schemas.RAW_COLUMNS) + (out["webapp_linked"], out["subscription_short"]))
        elif kind == "dead":
            dead.append(tuple(r[c] for c in schemas.RAW_COLUMNS))
    got = cleaning.trusted_rows(raw, RUN_TS).select(*schemas.RAW_COLUMNS, "webapp_linked", "subscription_short")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(kept, key=repr)
    rejects = cleaning.split_clean_rejects(raw).collect()
    assert sorted(map(tuple, rejects), key=repr) == sorted(dead, key=repr)


def test_standardize_is_idempotent(spark, tables):
    raw = read_table(spark, tables, "raw_inventory")
    once = cleaning.standardize(cleaning.cleanable_rows(raw).select(*schemas.RAW_COLUMNS))
    twice = cleaning.standardize(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.filter(" OR ".join(f"{c} IS NULL" for c in schemas.RAW_COLUMNS)).count() == 0


def test_build_trusted_job_writes_tables(spark, tables, tmp_path):
    raw = read_table(spark, tables, "raw_inventory")
    paths = layers.LayerPaths(str(tmp_path / "layers"))
    first = layers.build_trusted(spark, raw, paths, RUN_TS)
    table1 = sorted(map(tuple, layers.read_trusted(spark, paths.trusted).collect()), key=repr)
    second = layers.build_trusted(spark, raw, paths, RUN_TS)
    table2 = sorted(map(tuple, layers.read_trusted(spark, paths.trusted).collect()), key=repr)
    assert table1 == table2 and first.rows == second.rows == len(table1)
    assert {r.ingestion_date for r in layers.read_trusted(spark, paths.trusted).collect()} <= {dt.date(2024, 2, 1)}
    lines = [json.loads(r.value) for r in spark.read.text(first.dead_letter_path).collect()]
    rejects = [r.asDict() for r in cleaning.split_clean_rejects(raw).collect()]
    assert sorted(lines, key=repr) == sorted(rejects, key=repr) and first.dead_letter_rows == len(rejects)
    assert all(list(line) == schemas.RAW_COLUMNS for line in lines)
    lineage = spark.read.parquet(paths.lineage)
    assert lineage.count() == (2 if first.rows else 0)
    assert lineage.agg(F.max("row_count")).first()[0] in (first.rows, None)


def test_reconciliation_law(spark, tables):
    from invkit import runs
    r = runs.raw_trusted_reconciliation(spark, tables).first()
    assert r.raw_rows == r.dropped_rows + r.dead_letter_rows + r.trusted_rows


def test_refresh_requires_raw_and_counts_agree(spark, tables, tmp_path):
    import pytest
    from invkit import runs
    paths = layers.LayerPaths(str(tmp_path / "r"))
    with pytest.raises(layers.RawTableMissing):
        layers.inventory_refresh(spark, str(tmp_path / "absent"), paths, RUN_TS)
    assert not (tmp_path / "r").exists()
    layers.inventory_refresh(spark, f"{tables}/raw_inventory.parquet", paths, RUN_TS)
    total = layers.read_business(spark, paths.business).agg(F.sum("resource_count")).first()[0] or 0
    assert total == runs.raw_trusted_reconciliation(spark, tables).first().countable_rows


def test_tag_edge_cases_match_python(spark):
    # Made-up tag texts probing strict-JSON corner cases.
    cases = ['{"WebAppLinked":1e400}', '{"WebAppLinked":"true","x":1e400}', '{"WebAppLinked":"\\u0074rue"}',
             '{"WebAppLinked":"true\\u0000"}', '{"a":"\\ud800"}', '{"a":-0}', '{"a":1.5E+3}', '[1,2',
             '{"WebAppLinked":"true","WebAppLinked":1}', '{"WebAppLinked":1,"WebAppLinked":"true"}',
             '"abc', '\t{"WebAppLinked":"true"}\n', '{"a":01}', '{"a":.5}', '{"\\u0057ebAppLinked":"true"}']
    df = spark.createDataFrame([(c,) for c in cases], "tags string")
    got = {r.tags: (r.webapp_linked, r.rejected) for r in cleaning.tag_flags(df).collect()}
    assert got == {c: brute.tag_verdict(c)[:2] for c in cases}


def test_dead_letter_reasons_match_python(spark, tables):
    from collections import Counter
    raw = read_table(spark, tables, "raw_inventory")
    want = Counter()
    for r in raw.collect():
        kind, reason = brute.route(r.asDict())
        if kind == "dead":
            want[(brute.strip(r.resource_group).upper(), reason)] += 1
    got = {(r.resource_group, r.reason): r.rows for r in cleaning.dead_letter_reasons(raw).collect()}
    assert got == dict(want)


def test_tag_key_frequency_matches_python(spark, tables):
    from collections import Counter
    raw = read_table(spark, tables, "raw_inventory")
    rows, strings = Counter(), Counter()
    for r in raw.select("tags").collect():
        ok, v = brute.strict_json(brute.strip(r.tags or ""))
        if ok and isinstance(v, dict):
            for k, val in v.items():
                rows[k] += 1
                strings[k] += isinstance(val, str)
    got = {r.tag_key: (r.rows, r.string_rows) for r in cleaning.tag_key_frequency(raw).collect()}
    assert got == {k: (rows[k], strings[k]) for k in rows}


def test_webapp_linked_share_matches_python(spark, tables):
    from invkit import runs
    raw = read_table(spark, tables, "raw_inventory")
    counts = {}
    for r in raw.collect():
        kind, out = brute.route(r.asDict())
        if kind == "kept" and out["resource_group"] != "":
            c = counts.setdefault(out["resource_group"], [0, 0])
            c[0] += 1
            c[1] += out["webapp_linked"]
    got = {r.resource_group: (r.resource_count, r.linked_count, round(r.linked_share, 12))
           for r in runs.webapp_linked_share(spark, tables).collect()}
    assert got == {g: (n, k, round(k / n, 12)) for g, (n, k) in counts.items()}
