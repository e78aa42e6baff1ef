"""Unusual exports, column orders and typing errors against plain Python."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, permutations
from statistics import median

import pytest

from invkit import schemas
from invkit.functions.text import WHITESPACE
from invkit.operators import anomalies, cleaning, files
from invkit.sources.tables import read_table


def test_exports_against_those_before(spark, tables, monkeypatch):
    monkeypatch.setattr(anomalies, "BLOCK", 25)
    landing, sources, fields = (read_table(spark, tables, t) for t in ("landing_files", "object_sources", "schema_fields"))
    exporter = {r.generation: r.exporter for r in sources.collect()}
    created = {r.generation: r.time_created for r in landing.select("generation", "time_created").collect()}
    by_exporter = defaultdict(list)
    for r in files.rows_loaded(landing, fields).collect():
        if exporter.get(r.generation) is not None:
            by_exporter[exporter[r.generation]].append((created[r.generation], r.generation, r.rows))
    want = {}
    for name, exports in by_exporter.items():
        exports.sort()
        for i, (_, generation, rows) in enumerate(exports):
            before = [math.log(n + 1) for _, _, n in exports[max(i - 20, 0):i]]
            usual = median(before) if len(before) >= 5 else None
            spread = None if usual is None else median(abs(b - usual) for b in before)
            want[generation] = (name, rows, usual, spread, usual is not None and abs(math.log(rows + 1) - usual) > 5 * spread)
    got = {r.generation: tuple(r)[1:] for r in anomalies.unusual_exports(landing, sources, fields).collect()}
    assert got.keys() == want.keys()
    assert all(got[g][:2] == want[g][:2] and got[g][4] == want[g][4] and got[g][2:4] == pytest.approx(want[g][2:4]) for g in want)


def test_a_long_history_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(anomalies, "BLOCK", 25)
    pick, start = random.Random(1), datetime(2025, 4, 1)
    rows = [(i, start + timedelta(minutes=pick.randrange(3000)), pick.randrange(1, 500)) for i in range(120)]
    monkeypatch.setattr(files, "rows_loaded", lambda landing, fields: landing.selectExpr("generation", "size_bytes as rows"))
    landing = spark.createDataFrame(rows, "generation long, time_created timestamp, size_bytes long")
    sources = landing.selectExpr("generation", "'job' as exporter")
    got = {r.generation: r.usual for r in anomalies.unusual_exports(landing, sources, None).collect()}
    ordered = sorted((t, g, n) for g, t, n in rows)
    for i, (_, generation, _) in enumerate(ordered):
        before = [math.log(n + 1) for _, _, n in ordered[max(i - 20, 0):i]]
        assert got[generation] == (pytest.approx(median(before)) if len(before) >= 5 else None)


def test_best_order_is_the_best_of_all():
    pick = random.Random(2)
    for _ in range(300):
        n = pick.randrange(1, 6)
        fits = [[pick.randrange(4) for _ in range(n)] for _ in range(n)]

        def value(order):
            return sum(fits[p][c] for p, c in enumerate(order)), sum(p == c for p, c in enumerate(order))

        assert value(anomalies.best_order(fits)) == max(map(value, permutations(range(n))))


def test_proposals_fit_the_raw_values(spark, tables):
    landing, fields, raw = (read_table(spark, tables, t) for t in ("landing_files", "schema_fields", "raw_inventory"))
    known = [{str(v).strip(WHITESPACE).lower() for (v,) in raw.select(c).distinct().collect() if v is not None} - {""} for c in schemas.RAW_COLUMNS]
    tables_of = defaultdict(lambda: [[0] * 19 for _ in range(19)])
    for r in files.accepted_records(landing, fields).collect():
        for p, v in enumerate(r.fields):
            for c in range(19):
                tables_of[r.generation][p][c] += v.strip(WHITESPACE).lower() in known[c]
    got = {r.generation: r for r in anomalies.column_order_proposals(landing, fields, raw).collect()}
    for generation, fits in tables_of.items():
        present, best = sum(fits[i][i] for i in range(19)), sum(fits[p][c] for p, c in enumerate(anomalies.best_order(fits)))
        assert (generation in got) == (best > present)
        if best > present:
            r = got[generation]
            assert (r.present_score, r.best_score) == (present, best) and sorted(r.proposed) == sorted(schemas.RAW_COLUMNS)
            assert sum(fits[p][schemas.RAW_COLUMNS.index(c)] for p, c in enumerate(r.proposed)) == best


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        wrong = [i for i in range(len(a)) if a[i] != b[i]]
        return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_typos(rows):
    groups = defaultdict(Counter)
    for group, name in rows:
        if group and name:
            groups[group][name] += 1
    return sorted((group, a, b, names[a], names[b]) for group, names in groups.items()
                  for a, b in combinations(sorted(names, key=str.encode), 2)
                  if abs(len(a) - len(b)) < 2 and re.sub("[0-9]", "", a) != re.sub("[0-9]", "", b) and one_error(a, b))


def test_typing_errors(spark, tables):
    pick = random.Random(3)
    rows = [(pick.choice("gh"), "".join(pick.choice("ab1é😀​") for _ in range(pick.randrange(5)))) for _ in range(300)]
    made_up = spark.createDataFrame(rows, "resource_group string, resource_name string")
    assert sorted(map(tuple, anomalies.name_typos(made_up).collect())) == brute_typos(rows)
    trusted = cleaning.trusted_rows(read_table(spark, tables, "raw_inventory"), "2024-02-01").select("resource_group", "resource_name")
    assert sorted(map(tuple, anomalies.name_typos(trusted).collect())) == brute_typos(trusted.collect())


def test_what_is_left_of_names_is_never_broadcast(spark, capsys):
    names = spark.createDataFrame([("g", "abc"), ("g", "abd")], "resource_group string, resource_name string")
    pairs = anomalies.name_typos(names)
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [tuple(r) for r in pairs.collect()] == [("g", "abc", "abd", 1, 1)]
