"""Raw-layer quality measures: sketches within their error bounds, padding counts against plain Python."""

from pyspark.sql import functions as F

from invkit import runs, schemas
from invkit.functions.text import present, strip_ws
from invkit.sources.tables import read_table

import brute


def test_sketches_within_bounds(spark, tables):
    raw = read_table(spark, tables, "raw_inventory")
    exact = raw.agg(F.count_distinct("id").alias("ids"), F.count_distinct("subscription_id").alias("subs")).first()
    est = runs.approx_distinct_ids(spark, tables).first()
    assert est.rows == raw.count()
    assert abs(est.ids - exact.ids) <= 0.03 * exact.ids
    assert abs(est.subscriptions - exact.subs) <= 0.03 * exact.subs
    per = {r[0]: r[1] for r in raw.filter(present("id"))
           .select(F.upper(strip_ws("resource_group")).alias("g"), "id").filter("g <> ''")
           .groupBy("g").agg(F.count_distinct("id")).collect()}
    got = runs.approx_distinct_resources_per_group(spark, tables).collect()
    assert {r.resource_group for r in got} == set(per)
    assert all(abs(r.resources - per[r.resource_group]) <= max(1, 0.05 * per[r.resource_group]) for r in got)


def test_heavy_groups_bounds(spark, tables):
    raw = read_table(spark, tables, "raw_inventory")
    n = raw.count()
    counts = {r[0]: r[1] for r in raw.groupBy(F.upper(strip_ws("resource_group"))).count().collect()}
    got = {r.resource_group: r.est_rows for r in runs.approx_heavy_groups(spark, tables).collect()}
    assert {g for g, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[g] >= 0.005 * n and abs(c - counts[g]) <= 0.001 * n for g, c in got.items())


def test_whitespace_anomalies_match_python(spark, tables):
    raw = read_table(spark, tables, "raw_inventory")
    rows = [r.asDict() for r in raw.collect()]
    got = {r.column_name: r for r in runs.whitespace_anomalies(spark, tables).collect()}
    assert list(got) == schemas.RAW_COLUMNS or set(got) == set(schemas.RAW_COLUMNS)
    for c in schemas.RAW_COLUMNS:
        values = [r[c] for r in rows if r[c] is not None]
        forms = {}
        for v in values:
            forms.setdefault(brute.strip(v).upper(), set()).add(brute.strip(v))
        variants = sum(1 for v in values if len(forms[brute.strip(v).upper()]) > 1)
        want = (len(rows) - len(values), sum(v != brute.strip(v) for v in values),
                sum(brute.strip(v) == "" for v in values), variants)
        g = got[c]
        assert (g.null_values, g.padded_values, g.blank_values, g.case_variant_values) == want, c
