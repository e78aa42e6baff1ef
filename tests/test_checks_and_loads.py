"""Jobs that combine the validator, the loader and dead letters, against plain Python."""

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import functions as F

from invkit import runs, schemas
from invkit.operators import files
from invkit.sources import landing as landing_source
from invkit.sources.tables import read_table
from invkit.streaming import ingest, validate
from invkit.streaming.common import write_parts

import brute


def contents_of(spark, tables):
    return {r.generation: bytes(r.content) for r in read_table(spark, tables, "landing_files").select("generation", "content").collect()}


def test_header_with_a_quoted_line_break(spark):
    rows = [(1, b'A,"B\nC",D\n1,2,3\n'), (2, b'A,"B'), (3, b'A,"B\n"\n'), (4, b"\nX\n")]
    landing = spark.createDataFrame([(g, c, datetime(2025, 4, g, tzinfo=timezone.utc)) for g, c in rows],
                                    "generation long, content binary, time_created timestamp")
    got = {r.header_line: (r.objects, r.columns, r.matches_raw) for r in files.header_layouts(landing).collect()}
    assert got == {'A,"B': (3, 2, False), "": (1, 0, False)}


def test_objects_are_read_in_slices(spark, monkeypatch):
    # Made-up objects whose line ends, quotes and characters lie across the slices; the last is not UTF-8.
    texts = ['A,B\r\n"é\r\n😀",2\r\n\r\n3,"a""b"\r4,5\u2028 6', "", "\ufeffX\n", "\r\n1"]
    landing = spark.createDataFrame([*enumerate([t.encode() for t in texts] + [b"A\n\xff\n"])], "generation long, content binary").coalesce(1)

    def parsed():
        return sorted(map(repr, landing_source.parse_objects(landing, "both").collect()))

    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    whole = parsed()
    assert int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")) <= 16 << 20
    monkeypatch.setattr(landing_source, "SLICE", 3)
    assert parsed() == whole
    records = {(r.generation, r.record_no): r.fields for r in landing_source.csv_records(landing).collect()}
    assert records == {(0, 1): ["A", "B"], (0, 2): ["é\r\n😀", "2"], (0, 3): ["3", 'a"b'], (0, 4): ["4", "5\u2028 6"],
                       (2, 1): ["\ufeffX"], (3, 1): ["1"]}


def test_large_objects_never_reach_python_whole(spark, monkeypatch):
    most = 1 << 20
    text = b"A,B\n" + b"1,2\n" * most  # made up, a little over four slices
    landing = spark.createDataFrame([(1, text), (2, b""), (3, None)], "generation long, content binary")
    assert landing_source.csv_records(landing).count() == most + 1

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({**dict.fromkeys(landing_source.PARSED_SCHEMA.fieldNames()), "generation": batch["generation"],
                                "n_bytes": [len(c or b"") for c in batch["content"]]})

    monkeypatch.setattr(landing_source, "_parser", lambda *_: sizes)
    rows = landing_source.parse_objects(landing, "both").groupBy("generation").agg(F.max("n_bytes"), F.sum("n_bytes")).collect()
    assert sorted(map(tuple, rows)) == [(1, most, 2 * len(text)), (2, 0, 0), (3, 0, 0)]


def test_python_gets_few_bytes_at_a_time(spark):
    text = b"A,B\n" + b"1,2\n" * 50_000  # made up, about 200 kB
    landing = spark.createDataFrame([(n, text) for n in range(40)], "generation long, content binary").coalesce(1)
    assert landing_source.csv_records(landing).count() == 40 * 50_001

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n_bytes": [sum(map(len, batch["content"]))]})

    held = [r.n_bytes for r in landing.mapInPandas(sizes, "n_bytes long").collect()]
    assert sum(held) == 40 * len(text)
    assert max(held) <= (1 << 20) + len(text)


def test_bad_rows_of_both_stages(spark, tmp_path):
    # Made-up rows: three cannot be cleaned, one has no id and is dropped, and one is clean.
    clean = dict.fromkeys(schemas.RAW_COLUMNS, "x") | {"tags": "{}"}
    raw = [clean, clean | {"type": None}, clean | {"tags": "[]"}, clean | {"resource_name": None}, clean | {"id": "", "type": None}]
    spark.createDataFrame([tuple(r[c] for c in schemas.RAW_COLUMNS) for r in raw], schemas.RAW_SCHEMA).write.parquet(
        str(tmp_path / "raw_inventory"))
    trusted = [clean, clean | {"type": ""}, clean | {"resource_group": ""}]
    now = datetime(2025, 4, 1, tzinfo=timezone.utc)
    spark.createDataFrame([(*[r[c] for c in schemas.RAW_COLUMNS], now) for r in trusted], schemas.TRUSTED_STORED_SCHEMA).write.parquet(
        str(tmp_path / "trusted_inventory"))
    assert {r.stage: r.bad_rows for r in runs.bad_row_metrics(spark, str(tmp_path)).collect()} == {"trusted": 3, "business": 0}


def test_reconciliation(spark, tables):
    got = {r.generation: tuple(r)[1:] for r in runs.load_reconciliation(spark, tables).collect()}
    want = {}
    for generation, content in contents_of(spark, tables).items():
        reason, rejected = brute.validate(content), brute.load_verdict(content)[0]
        records = brute.csv_records(content)
        n = None if records is None else max(len(records) - 1, 0)
        loaded = rejected is None
        rows = n if loaded else 0
        want[generation] = (reason, loaded, n, rows, (reason == "passed") != loaded and (reason == "passed" or rows > 0))
    assert got == want


def test_streams_read_only_ids_that_could_match(spark, tmp_path):
    root = str(tmp_path / "v")
    old = spark.createDataFrame([(i, f"2025-04-{i:02}") for i in range(1, 29)], "event_id long, day string")
    write_parts(old, f"{root}/judged", "day", 1)
    write_parts(old.limit(3), f"{root}/judged", "day", 2)
    batch = spark.createDataFrame([(5, datetime(2025, 4, 5, 12, tzinfo=timezone.utc)), (9, datetime(2025, 5, 1, tzinfo=timezone.utc))],
                                  "event_id long, event_time timestamp")
    found = validate.judged_before(batch, root, 7)
    assert [r.event_id for r in found.collect()] == [5] and all("day=2025-04-05" in f for f in found.inputFiles())
    assert validate.judged_before(batch, root, 1).collect() == []
    ids = spark.range(5000).select(F.col("id").cast("string").alias("message_id")).withColumn(
        "part", F.pmod(F.xxhash64("message_id"), F.lit(16)))
    write_parts(ids, f"{root}/seen", "part", 1)
    one = ids.filter("message_id = '77'")
    found = ingest.seen_before(one, f"{root}/seen", 2)
    assert "77" in {r.message_id for r in found.collect()} and len({f.split("part=")[1].split("/")[0] for f in found.inputFiles()}) == 1
