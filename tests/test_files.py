"""Landed objects: CSV records, verdicts, loads and profiles, checked against plain Python."""

from pyspark.sql import functions as F

from invkit import schemas
from invkit.functions.text import pascal_to_snake
from invkit.operators import files
from invkit.sources.landing import csv_records
from invkit.sources.tables import read_table

import brute


def _landing(spark, tables):
    return read_table(spark, tables, "landing_files")


def _contents(spark, tables):
    return {r.generation: bytes(r.content) for r in _landing(spark, tables).select("generation", "content").collect()}


def test_header_names(spark):
    examples = {"ResourceID": "resource_id", "CreatedDate": "created_date", "SKU": "sku",
                "HTTPServer2Name": "http_server2_name", "already_snake": "already_snake",
                "Client_Name": "client__name", "Resource Group": "resource _group"}
    df = spark.createDataFrame([(k,) for k in examples], "h string")
    got = {r.h: r.c for r in df.select("h", pascal_to_snake("h").alias("c")).collect()}
    assert got == examples
    assert all(brute.pascal_to_snake(k) == v for k, v in examples.items())


def test_records_match_python_csv(spark, tables):
    got = {}
    for r in csv_records(_landing(spark, tables)).collect():
        got.setdefault(r.generation, []).append((r.record_no, list(r.fields)))
    for gen, content in _contents(spark, tables).items():
        recs = brute.csv_records(content) if content else []
        want = [(i + 1, rec) for i, rec in enumerate(recs or [])]
        assert sorted(got.get(gen, [])) == want


def test_small_objects_parse(spark):
    # Made-up objects: quoted comma, doubled quote, quoted line break, CRLF, blank line, BOM, short row.
    objs = [(1, b'A,B\r\n"x,1","say ""hi"""\r\n\r\n"two\nlines",z\n'), (2, b"\xef\xbb\xbfA,B\nshort\n"),
            (3, b""), (4, b"\xff\xfe,bad\n")]
    df = spark.createDataFrame(objs, "generation long, content binary")
    got = sorted((r.generation, r.record_no, list(r.fields)) for r in csv_records(df).collect())
    assert got == [(1, 1, ["A", "B"]), (1, 2, ["x,1", 'say "hi"']), (1, 3, ["two\nlines", "z"]),
                   (2, 1, ["\ufeffA", "B"]), (2, 2, ["short"])]


def test_verdicts_match_python(spark, tables):
    landing = _landing(spark, tables)
    contents = _contents(spark, tables)
    verdicts = {r.generation: (r.status, r.reason) for r in files.validate_files(landing).collect()}
    for gen, content in contents.items():
        reason = brute.validate(content)
        assert verdicts[gen] == ("success" if reason == "passed" else "error", reason), gen


def test_load_checks_and_rows_match_python(spark, tables):
    landing = _landing(spark, tables)
    fields = read_table(spark, tables, "schema_fields")
    checks = {r.generation: r for r in files.load_checks(landing, fields).collect()}
    loaded = sorted(map(tuple, files.csv_load_rows(landing, fields).collect()), key=repr)
    want_rows = []
    for gen, content in _contents(spark, tables).items():
        reason, rows = brute.load_verdict(content)
        assert checks[gen].reason == reason, gen
        assert checks[gen].accepted == (reason is None)
        want_rows += [tuple(r) for r in rows or []]
    assert loaded == sorted(want_rows, key=repr)


def test_expectations_and_profiles(spark, tables):
    landing = _landing(spark, tables)
    contents = _contents(spark, tables)
    non_empty = {r.generation: (r.data_records, r.passed) for r in files.expect_non_empty(landing).collect()}
    for gen, content in contents.items():
        recs = brute.csv_records(content) if content else []
        n = None if recs is None else max(len(recs) - 1, 0)
        assert non_empty[gen] == (n, bool(n))
    prof = {r.generation: r for r in files.profile_files(landing).collect()}
    tokens = set(files.MISSING_TOKENS)
    for gen, content in contents.items():
        recs = brute.csv_records(content) if content else None
        if not recs:
            assert gen not in prof
            continue
        header, data = recs[0], recs[1:]
        if any(len(r) > len(header) for r in data):
            assert prof[gen].readable is False
            continue
        cells = [tuple(None if c in tokens else c for c in r + [None] * (len(header) - len(r))) for r in data]
        assert prof[gen].row_count == len(cells)
        assert prof[gen].duplicate_rows == len(cells) - len(set(cells))
        assert prof[gen].empty_rows == sum(all(c is None for c in r) for r in cells)
        assert prof[gen].null_cells == sum(c is None for r in cells for c in r)


def test_normalize_headers_flags_collisions(spark):
    df = spark.createDataFrame([(7, b"ResourceID,Resource_ID,resource_id,Name\n")], "generation long, content binary")
    df = df.select("generation", F.lit("b").alias("bucket"), F.lit("n").alias("name"), "content")
    got = sorted((r.position, r.column_name, r.collides) for r in files.normalize_headers(df).collect())
    assert got == [(1, "resource_id", True), (2, "resource_id", True), (3, "resource_id", True), (4, "name", False)]


def test_raw_layout_is_declared(spark, tables):
    declared = [n for _, n, _, _ in schemas.declared_fields(read_table(spark, tables, "schema_fields"), "raw_inventory")]
    assert declared == schemas.RAW_COLUMNS


def test_expect_not_null_matches_python(spark, tables):
    landing = _landing(spark, tables)
    got = {r.generation: (r.has_column, r.null_count, r.passed) for r in files.expect_not_null(landing).collect()}
    want = {}
    for gen, content in _contents(spark, tables).items():
        recs = brute.csv_records(content) if content else None
        if not recs or len(recs) < 2:
            continue
        header, data = recs[0], recs[1:]
        if "ResourceID" in header:
            pos = header.index("ResourceID") + 1
            short = sum(len(r) < pos for r in data)
            want[gen] = (True, short, short == 0)
        else:
            want[gen] = (False, None, False)
    assert got == want


def test_header_layouts_match_python(spark, tables):
    import re
    landing = _landing(spark, tables)
    created = {r.generation: r.time_created for r in landing.select("generation", "time_created").collect()}
    want = {}
    for gen, content in _contents(spark, tables).items():
        recs = brute.csv_records(content) if content else None
        if not content or recs is None:
            continue
        line = re.split(r"\r\n|\r|\n", content.decode("utf-8"), maxsplit=1)[0]
        header = recs[0] if recs else []
        names = [brute.pascal_to_snake(h) for h in header]
        alt = ["resource_id" if c == "id" else c for c in brute.RAW]
        entry = want.setdefault(line, [0, [], 0 if line == "" else len(header), False])
        entry[0] += 1
        entry[1].append(created[gen])
        entry[3] = entry[3] or names in (brute.RAW, alt)
    got = {r.header_line: (r.objects, r.first_seen, r.last_seen, r.columns, r.matches_raw)
           for r in files.header_layouts(landing).collect()}
    assert got == {k: (v[0], min(v[1]), max(v[1]), v[2], v[3]) for k, v in want.items()}


def test_inferred_types_match_python(spark, tables):
    import re
    int_re = re.compile(r"^[ \t]*[+-]?[0-9]+[ \t]*$")
    num_re = re.compile(r"^[ \t]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))[ \t]*$")
    bools = {"True", "TRUE", "true", "False", "FALSE", "false"}
    tokens = set(files.MISSING_TOKENS)
    want = {}
    for gen, content in _contents(spark, tables).items():
        recs = brute.csv_records(content) if content else None
        if not recs:
            continue
        recs[0][0] = recs[0][0].lstrip("\ufeff") if recs[0] else recs[0]
        header, data = recs[0], recs[1:]
        if any(len(r) > len(header) for r in data):
            continue
        for i, name in enumerate(header):
            vals = [r[i] for r in data if i < len(r) and r[i] not in tokens]
            nulls = len(data) - len(vals)
            if not data:
                t = "string"
            elif not vals:
                t = "double"
            elif all(int_re.match(v) for v in vals) and nulls == 0:
                t = "bigint"
            elif all(num_re.match(v) for v in vals):
                t = "double"
            elif all(v in bools for v in vals) and nulls == 0:
                t = "boolean"
            else:
                t = "string"
            want[(gen, i + 1)] = (name, t, nulls)
    got = {(r.generation, r.position): (r.column_name, r.inferred_type, r.null_count)
           for r in files.csv_scan_inferred(_landing(spark, tables)).collect()}
    assert got == want


def test_daily_cycle_counts_raw_plus_loaded_rows(spark, tables, tmp_path):
    from invkit.operators import cleaning, kpi
    from invkit.plans import layers, loading
    raw = read_table(spark, tables, "raw_inventory")
    landing = _landing(spark, tables)
    fields = read_table(spark, tables, "schema_fields")
    paths = layers.LayerPaths(str(tmp_path / "cycle"))
    loading.daily_cycle(spark, raw, landing, fields, paths, "2024-02-01 00:00:00")
    got = sorted(map(tuple, layers.read_business(spark, paths.business).drop("report_date").collect()), key=repr)
    combined = raw.unionByName(files.csv_load_rows(landing, fields))
    want = kpi.count_per_key(cleaning.trusted_rows(combined, "2024-02-01 00:00:00"))
    assert got == sorted(map(tuple, want.collect()), key=repr)
    events = spark.read.parquet(paths.load_events)
    assert events.count() == landing.count()


def test_validation_events_are_partitioned_by_status(spark, tables, tmp_path):
    from invkit.plans import sinks
    verdicts = files.validate_files(_landing(spark, tables))
    path = str(tmp_path / "validation_events")
    sinks.append(files.validation_events(verdicts), path, ["status"])
    events = spark.read.parquet(path)
    assert events.count() == verdicts.count()
    statuses = {p.name for p in (tmp_path / "validation_events").iterdir() if p.name.startswith("status=")}
    assert statuses == {f"status={s.status}" for s in verdicts.select("status").distinct().collect()}


def test_file_size_quantiles_within_rank_bounds(spark, tables):
    landing = _landing(spark, tables)
    meta = {r.generation: (r.content_type, r.size_bytes) for r in landing.select("generation", "content_type", "size_bytes").collect()}
    records = {r.generation: r.data_records for r in files.expect_non_empty(landing).collect()}
    for row in files.approx_file_size_quantiles(landing).collect():
        sizes = sorted(s for ct, s in meta.values() if ct == row.content_type)
        recs = sorted(records[g] for g, (ct, _) in meta.items() if ct == row.content_type and records[g] is not None)
        assert row.objects == len(sizes)
        for values, got in ((sizes, (row.size_p50, row.size_p90, row.size_p99)),
                            (recs, (row.records_p50, row.records_p90, row.records_p99))):
            if not values:
                continue
            n = len(values)
            for q, v in zip((0.5, 0.9, 0.99), got):
                assert v in values
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert any(abs(rank - q * n) <= max(1, 0.01 * n) for rank in ranks)


def test_load_rejection_details_match_python(spark, tables):
    landing = _landing(spark, tables)
    fields = read_table(spark, tables, "schema_fields")
    rules = {"field_count": lambda r: len(r) != 19,
             "quoted_line_break": lambda r: any("\n" in f or "\r" in f for f in r),
             "required_empty": lambda r: any(r[p - 1] == "" for p in (1, 2, 3, 4, 5, 8) if p <= len(r))}
    want = {}
    for gen, content in _contents(spark, tables).items():
        reason, _ = brute.load_verdict(content)
        if reason is None:
            continue
        if reason in rules:
            bad = [i + 2 for i, r in enumerate(brute.csv_records(content)[1:]) if rules[reason](r)]
            want[gen] = (reason, bad[0], len(bad))
        else:
            want[gen] = (reason, None, None)
    got = {r.generation: (r.reason, r.record_no, r.bad_records) for r in files.load_rejections(landing, fields).collect()}
    assert got == want


def test_normalize_headers_match_python(spark, tables):
    want = {}
    for gen, content in _contents(spark, tables).items():
        recs = brute.csv_records(content) if content else None
        if not recs:
            continue
        names = [brute.pascal_to_snake(h) for h in recs[0]]
        for i, h in enumerate(recs[0]):
            want[(gen, i + 1)] = (h, names[i], names.count(names[i]) > 1)
    got = {(r.generation, r.position): (r.header, r.column_name, r.collides)
           for r in files.normalize_headers(_landing(spark, tables)).collect()}
    assert got == want


def test_daily_landing_summary_matches_python(spark, tables):
    landing = _landing(spark, tables)
    fields = read_table(spark, tables, "schema_fields")
    rows = landing.select("generation", "bucket", "name", "time_created", "size_bytes", "content").collect()
    first = {}
    for r in rows:
        key = (r.bucket, r.name)
        first[key] = min(first.get(key, r.time_created), r.time_created)
    want = {}
    for r in rows:
        content = bytes(r.content)
        reason, loaded = brute.load_verdict(content)
        d = want.setdefault(r.time_created.date(), [0, 0, 0, 0, 0, 0])
        d[0] += 1
        d[1] += r.size_bytes
        d[2] += brute.validate(content) == "passed"
        d[3] += reason is None
        d[4] += len(loaded) if reason is None else 0
        d[5] += r.time_created > first[(r.bucket, r.name)]
    got = {r.day: [r.objects, r.bytes, r.passed, r.loaded, r.rows_loaded, r.reloaded_names]
           for r in files.daily_landing_summary(landing, fields).collect()}
    assert got == want
