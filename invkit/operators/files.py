"""Checks, loads and profiles of landed CSV objects.

All per-object results are aggregates over the record rows produced by
:mod:`invkit.sources.landing`, grouped by ``generation`` (the object version).
Map-side partial aggregation keeps the shuffle small even when one object
holds most of the records; per-object results are then joined back to the
object list, which is one row per object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invkit import schemas
from invkit.functions.text import pascal_to_snake, strip_ws
from invkit.session import utc_date
from invkit.sources.landing import csv_records, parse_objects, strip_bom

#: Cell texts a profiling read treats as missing (exact, case-sensitive).
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

#: Column the validator requires in every export's header.
VALIDATED_COLUMN = "ResourceID"

RAW_FIELD_COUNT = len(schemas.RAW_COLUMNS)


def objects(landing: DataFrame) -> DataFrame:
    """One row per object version, without its bytes."""
    return landing.select("generation", "bucket", "name", "content_type", "size_bytes", "time_created")


def _header(is_header: Column) -> Column:
    """Aggregate: the object's header record, from parsed rows."""
    return F.max_by(F.when(is_header, F.col("fields")), F.coalesce(is_header, F.lit(False)))


# ---- expectations and the validator ----------------------------------------

def expect_non_empty(landing: DataFrame) -> DataFrame:
    """Objects with no data record (zero bytes or header only) fail.

    One parse of the bytes gives, per object, its UTF-8 status and records; a
    single aggregate turns them into the verdict.
    """
    stats = parse_objects(landing, "csv").groupBy("generation").agg(
        F.max("utf8").alias("utf8"), F.count_if(F.col("record_no") > 1).alias("n"))
    data_records = F.when(F.col("utf8"), F.col("n"))
    return stats.select("generation", data_records.alias("data_records"),
                        F.coalesce(data_records > 0, F.lit(False)).alias("passed"))


def _first_position(header: Column, column: str) -> Column:
    return F.array_position(header, F.lit(column))


def _last_position(header: Column, column: str) -> Column:
    rev = F.array_position(F.reverse(header), F.lit(column))
    return F.when(rev > 0, F.size(header) - rev + 1).otherwise(F.lit(0))


def expect_not_null(landing: DataFrame, column: str = VALIDATED_COLUMN) -> DataFrame:
    """Per object with data: is the column in the header, and how many records are too short to hold it.

    Records are first counted per (object, field count), so the per-object
    step sees a short list of field counts rather than every record.
    """
    parsed = parse_objects(landing, "csv").filter(F.col("record_no") >= 1)
    widths = parsed.groupBy(
        "generation", F.when(F.col("record_no") == 1, F.col("fields")).alias("h"),
        F.when(F.col("record_no") > 1, F.size("fields")).alias("n")).agg(F.count(F.lit(1)).alias("records"))
    per = widths.groupBy("generation").agg(
        F.max_by("h", F.col("h").isNotNull()).alias("header"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("records"))).alias("data_records"),
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("n", "records"))).alias("widths"))
    pos = _first_position(F.col("header"), column)
    short = F.aggregate(F.filter("widths", lambda w: w["n"] < pos), F.lit(0).cast("long"),
                        lambda acc, w: acc + w["records"])
    out = per.filter(F.col("data_records") > 0)
    has = pos > 0
    null_count = F.when(has, short).cast("long")
    return out.select("generation", has.alias("has_column"), null_count.alias("null_count"),
                      (has & (null_count == 0)).alias("passed"))


def _validation_stats() -> list[Column]:
    """Per-object aggregates over records read line by line, for :func:`_validation_reason`."""
    data = F.col("by_line") & (F.col("record_no") > 1)
    return [F.max("utf8").alias("utf8"), _header(F.col("by_line") & (F.col("record_no") == 1)).alias("line_header"),
            F.count_if(data).alias("line_records"), F.min(F.when(data, F.size("fields"))).alias("min_fields")]


def _validation_reason(column: str) -> Column:
    pos = _last_position(F.coalesce(F.col("line_header"), F.array().cast("array<string>")), column)
    return (F.when(~F.col("utf8"), F.lit("download_failed"))
            .when(F.col("line_records") == 0, F.lit("empty_file"))
            .when(pos == 0, F.lit("missing_column"))
            .when(F.col("min_fields") < pos, F.lit("null_values"))
            .otherwise(F.lit("passed")))


def validate_files(landing: DataFrame, column: str = VALIDATED_COLUMN) -> DataFrame:
    """One verdict per object version; the first failing check gives the reason.

    ``download_failed`` (bytes are not UTF-8), ``empty_file`` (no data record),
    ``missing_column`` (no header field equals the column), ``null_values`` (a
    data record too short to hold the column), else ``passed``. The text is
    split at every line break before CSV parsing, as a line-based validator does.
    """
    stats = parse_objects(landing, "lines").groupBy("generation").agg(*_validation_stats())
    verdicts = stats.select("generation", _validation_reason(column).alias("reason"))
    return objects(landing).join(verdicts, "generation").select(
        "generation", "bucket", "name",
        F.when(F.col("reason") == "passed", F.lit("success")).otherwise(F.lit("error")).alias("status"), "reason")


def validation_events(verdicts: DataFrame) -> DataFrame:
    """The validator's messages: one per object, with a readable message."""
    message = (F.when(F.col("status") == "success", F.concat(F.lit("validation passed for "), F.col("name")))
               .otherwise(F.concat(F.lit("validation failed for "), F.col("name"), F.lit(": "), F.col("reason"))))
    return verdicts.select(F.col("name").alias("file"), "bucket", "generation", "status", "reason",
                           message.alias("message"))


# ---- loading ----------------------------------------------------------------

def required_positions(schema_fields: DataFrame, table: str = "raw_inventory") -> list[int]:
    return [p for p, _, _, mode in schemas.declared_fields(schema_fields, table) if mode.upper() == "REQUIRED"]


def record_rules(schema_fields: DataFrame) -> dict[str, Column]:
    """What a load demands of each data record: whether one breaks the rule, by the rule's name, in the order they are told."""
    req_empty = F.lit(False)
    for p in required_positions(schema_fields):
        req_empty = req_empty | F.coalesce(F.try_element_at("fields", F.lit(p)) == F.lit(""), F.lit(False))
    return {"field_count": F.size("fields") != RAW_FIELD_COUNT,
            "quoted_line_break": F.exists("fields", lambda f: f.rlike("[\\r\\n]")), "required_empty": req_empty}


def _load_stats(schema_fields: DataFrame) -> list[Column]:
    """Per-object aggregates over records read as CSV, for :func:`_load_verdict`."""
    record = ~F.col("by_line")
    data = record & (F.col("record_no") > 1)
    count, line_break, req_empty = record_rules(schema_fields).values()
    stats = [F.max("utf8").alias("utf8"), F.max("n_bytes").alias("n_bytes"), F.count_if(data).alias("n_data"),
             F.coalesce(F.max(record & (F.col("record_no") == 1) & line_break), F.lit(False)).alias("header_break")]
    for rule, broken in (("count", count), ("break", line_break), ("req", req_empty)):
        stats += [F.count_if(data & broken).alias(f"n_{rule}"),
                  F.min(F.when(data & broken, F.col("record_no"))).alias(f"r_{rule}")]
    return stats


def _load_verdict() -> list[Column]:
    """What :func:`load_checks` tells of an object, from its aggregates."""
    reason = (F.when(F.col("n_bytes") == 0, F.lit("empty_object"))
              .when(~F.col("utf8"), F.lit("not_utf8"))
              .when(F.col("n_count") > 0, F.lit("field_count"))
              .when((F.col("n_break") > 0) | F.col("header_break"), F.lit("quoted_line_break"))
              .when(F.col("n_req") > 0, F.lit("required_empty")))

    def of_rule(prefix: str) -> Column:
        return (F.when(reason == "field_count", F.col(f"{prefix}_count"))
                .when(reason == "quoted_line_break", F.col(f"{prefix}_break"))
                .when(reason == "required_empty", F.col(f"{prefix}_req")))

    return [reason.isNull().alias("accepted"), reason.alias("reason"), of_rule("r").alias("record_no"),
            of_rule("n").alias("bad_records"), F.when(F.col("utf8"), F.col("n_data")).alias("data_records"),
            F.when(reason.isNull(), F.col("n_data")).otherwise(F.lit(0)).alias("rows_loaded")]


def load_checks(landing: DataFrame, schema_fields: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Per object: whether an all-or-nothing load accepts it, and the first rule it breaks.

    Rules in order: ``empty_object`` (zero bytes), ``not_utf8``, ``field_count``
    (a data record without exactly 19 fields), ``quoted_line_break`` (in the header too),
    ``required_empty`` (an empty field at a REQUIRED position). ``record_no``
    and ``bad_records`` describe the data records breaking the reported rule.
    ``records`` may pass in the objects' parsed rows (:func:`parse_objects`) when already at hand.
    """
    parsed = records if records is not None else parse_objects(landing, "csv")
    stats = parsed.groupBy("generation").agg(*_load_stats(schema_fields)).select("generation", *_load_verdict())
    return objects(landing).join(stats, "generation").select(
        "generation", "bucket", "name", "time_created", "size_bytes", *stats.columns[1:])


def object_verdicts(landing: DataFrame, schema_fields: DataFrame, column: str = VALIDATED_COLUMN) -> DataFrame:
    """Per object, from one pass over its bytes: the validator's ``verdict`` beside what :func:`load_checks` tells."""
    validation = _validation_stats()[1:]  # both begin with the object's UTF-8 status
    stats = parse_objects(landing, "both").groupBy("generation").agg(*_load_stats(schema_fields), *validation)
    return stats.select("generation", _validation_reason(column).alias("verdict"), *_load_verdict())


def bind_raw(records: DataFrame, schema_fields: DataFrame, *others: str) -> DataFrame:
    """Data records bound by position to the raw columns, after the ``others`` as they are; an empty nullable field becomes NULL."""
    declared = schemas.declared_fields(schema_fields, "raw_inventory")
    cols = []
    for pos, name, _, mode in declared:
        v = F.try_element_at("fields", F.lit(pos))
        cols.append((v if mode.upper() == "REQUIRED" else F.nullif(v, F.lit(""))).alias(name))
    return records.select(*others, *cols)


def accepted_records(landing: DataFrame, schema_fields: DataFrame, checks: DataFrame | None = None,
                     records: DataFrame | None = None) -> DataFrame:
    """Data records of accepted objects, with their generation and record number.

    ``records`` may pass in the objects' parsed rows (:func:`parse_objects`) when already at hand.
    """
    records = records if records is not None else parse_objects(landing, "csv")
    checks = checks if checks is not None else load_checks(landing, schema_fields, records)
    ok = checks.filter("accepted").select("generation")
    return records.filter(F.col("record_no") > 1).select("generation", "record_no", "fields").join(
        ok, "generation", "left_semi")


def csv_load_rows(landing: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """The raw rows an all-or-nothing load of every landed object appends."""
    return bind_raw(accepted_records(landing, schema_fields), schema_fields)


def rows_loaded(landing: DataFrame, schema_fields: DataFrame) -> DataFrame:
    return load_checks(landing, schema_fields).filter("accepted").select("generation", F.col("rows_loaded").alias("rows"))


def load_rejections(landing: DataFrame, schema_fields: DataFrame) -> DataFrame:
    return (load_checks(landing, schema_fields).filter(~F.col("accepted"))
            .select("generation", "reason", "record_no", "bad_records"))


def load_reconciliation(landing: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """Per object: the validator's reason beside the load's outcome, and whether the two disagree."""
    passed = F.col("verdict") == "passed"
    mismatch = (passed & ~F.col("accepted")) | (~passed & F.col("accepted") & (F.col("rows_loaded") > 0))
    return object_verdicts(landing, schema_fields).select(
        "generation", F.col("verdict").alias("reason"), F.col("accepted").alias("loaded"), "data_records",
        "rows_loaded", mismatch.alias("mismatch"))


def failures_by_exporter(landing: DataFrame, sources: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """Per exporter: its landed objects, how many fail validation, loading or either, and the latest failure.

    ``sources`` names the exporter of each generation. Objects that it does
    not name one for form a group of their own, with exporter NULL.
    """
    invalid, rejected = F.col("verdict") != "passed", ~F.col("accepted")
    judged = objects(landing).join(object_verdicts(landing, schema_fields), "generation").join(
        sources.select("generation", "exporter"), "generation", "left")
    return judged.groupBy("exporter").agg(
        F.count(F.lit(1)).alias("objects"), F.count_if(invalid).alias("invalid"), F.count_if(rejected).alias("rejected"),
        F.count_if(invalid | rejected).alias("failed"),
        F.max(F.when(invalid | rejected, F.col("time_created"))).alias("last_failure"))


def misbound_loads(landing: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """Accepted objects with rows whose resource id contradicts their subscription or group column.

    Fields bind by position, so an export with other columns than expected
    puts values in the wrong ones. A resource id names its subscription and
    group, which shows the mistake. The counts come from the same pass that
    decides whether an object is accepted.
    """
    def cleaned(column: str) -> Column:
        return F.upper(strip_ws(F.try_element_at("fields", F.lit(schemas.RAW_COLUMNS.index(column) + 1))))

    path = "^/SUBSCRIPTIONS/([^/]+)/RESOURCEGROUPS/([^/]+)/"
    checked = ~F.col("by_line") & (F.col("record_no") > 1) & cleaned("id").rlike(path)

    def contradicts(column: str, group: int) -> Column:
        return checked & (cleaned(column) != F.regexp_extract(cleaned("id"), path, group))

    counts = parse_objects(landing, "csv").groupBy("generation").agg(
        *_load_stats(schema_fields), F.count_if(checked).alias("checked_rows"),
        F.count_if(contradicts("subscription_id", 1)).alias("subscription_mismatches"),
        F.count_if(contradicts("resource_group", 2)).alias("group_mismatches"))
    found = ["checked_rows", "subscription_mismatches", "group_mismatches"]
    return counts.select("generation", *_load_verdict(), *found).filter(
        F.col("accepted") & ((F.col("subscription_mismatches") > 0) | (F.col("group_mismatches") > 0))).select(
        "generation", "rows_loaded", *found)


# ---- headers ----------------------------------------------------------------

def normalize_headers(landing: DataFrame) -> DataFrame:
    """Each export's header fields with the snake_case names a load writes."""
    header = csv_records(landing, header_only=True)
    cells = header.select("generation", F.posexplode("fields").alias("p", "header"))
    named = cells.select("generation", (F.col("p") + 1).cast("int").alias("position"), "header",
                         pascal_to_snake(F.col("header")).alias("column_name"))
    # The window spans one object's header names only.
    dup = F.count(F.lit(1)).over(Window.partitionBy("generation", "column_name")) > 1
    return named.withColumn("collides", dup)


def header_layouts(landing: DataFrame) -> DataFrame:
    """Distinct header lines among landed exports and whether they bind to raw correctly.

    Objects are grouped by their first line. Each distinct line is then read
    as a CSV text of its own, so a quoted line break in a header changes
    neither its number of columns nor that of others with the same line.
    """
    per = parse_objects(landing, "csv", header_only=True).filter("record_no = 0 AND utf8 AND n_bytes > 0").select(
        "generation", F.col("first_line").alias("header_line")).join(landing.select("generation", "time_created"), "generation")
    lines = per.groupBy("header_line").agg(F.count(F.lit(1)).alias("objects"), F.min("time_created").alias("first_seen"),
                                           F.max("time_created").alias("last_seen"))
    texts = lines.select(F.xxhash64("header_line").alias("generation"), F.col("header_line").cast("binary").alias("content"))
    header = parse_objects(texts, "csv", header_only=True).filter("record_no = 1").select("generation", F.col("fields").alias("header"))
    names = F.transform(F.col("header"), lambda f: pascal_to_snake(f))
    raw = F.array(*[F.lit(c) for c in schemas.RAW_COLUMNS])
    raw_alt = F.array(*[F.lit("resource_id" if c == "id" else c) for c in schemas.RAW_COLUMNS])
    matches = (F.col("header_line") != "") & F.coalesce((names == raw) | (names == raw_alt), F.lit(False))
    columns = F.when(F.col("header_line") == "", F.lit(0)).otherwise(F.coalesce(F.size("header"), F.lit(0)))
    return lines.withColumn("generation", F.xxhash64("header_line")).join(header, "generation", "left").select(
        "header_line", "objects", "first_seen", "last_seen", columns.cast("int").alias("columns"), matches.alias("matches_raw"))


# ---- profiling ----------------------------------------------------------------

def _missing_cell(c: Column) -> Column:
    return c.isNull() | c.isin(*MISSING_TOKENS)


def _profile_cells(recs: DataFrame) -> DataFrame:
    """Records with cells normalised for profiling: missing tokens as NULL."""
    cells = F.transform("fields", lambda c: F.when(~_missing_cell(c), c))
    return recs.select("generation", "record_no", "fields", cells.alias("cells"))


def profile_files(landing: DataFrame) -> DataFrame:
    """Per readable export: data records, exact duplicates, all-missing records and missing cells.

    Short records are padded with missing cells; an object with a record
    longer than its header is unreadable and gets NULL counts. Duplicates are
    found by grouping records on their cells with trailing missing cells
    dropped, which equals comparing padded records.
    """
    recs = _profile_cells(csv_records(landing, drop_bom=True))
    nonmissing = F.size(F.filter("cells", lambda c: c.isNotNull()))
    present_mask = F.transform("cells", lambda c: c.isNotNull())
    last_idx = F.when(F.array_position(F.reverse(present_mask), F.lit(True)) > 0,
                      F.size("cells") - F.array_position(F.reverse(present_mask), F.lit(True)) + 1).otherwise(0)
    key = F.when(last_idx > 0, F.slice("cells", F.lit(1), last_idx)).otherwise(F.array().cast("array<string>"))
    is_header = F.col("record_no") == 1
    step1 = recs.groupBy("generation", is_header.alias("is_header"), key.alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(nonmissing).alias("present"), F.max(F.size("fields")).alias("width"))
    step2 = step1.groupBy("generation").agg(
        F.max(F.when(F.col("is_header"), F.col("width"))).alias("header_width"),
        F.max(F.when(~F.col("is_header"), F.col("width"))).alias("max_width"),
        F.sum(F.when(~F.col("is_header"), F.col("n"))).alias("rows"),
        F.count_if(~F.col("is_header")).alias("distinct_rows"),
        F.sum(F.when(~F.col("is_header") & (F.size("key") == 0), F.col("n"))).alias("empty"),
        F.sum(F.when(~F.col("is_header"), F.col("present"))).alias("present"),
    ).filter(F.col("header_width").isNotNull())
    readable = F.coalesce(F.col("max_width") <= F.col("header_width"), F.lit(True))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")

    def when_ok(e: Column) -> Column:
        return F.when(readable, e.cast("long"))

    return step2.select(
        "generation", readable.alias("readable"), when_ok(rows).alias("row_count"),
        when_ok(rows - F.col("distinct_rows")).alias("duplicate_rows"),
        when_ok(F.coalesce(F.col("empty"), F.lit(0))).alias("empty_rows"),
        when_ok(rows * F.col("header_width") - F.coalesce(F.col("present"), F.lit(0))).alias("null_cells"))


_INT = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"
_NUM = r"^[ \t]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))[ \t]*\z"
_BOOL = ["True", "TRUE", "true", "False", "FALSE", "false"]


def approx_file_size_quantiles(landing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th/90th/99th percentiles of object sizes and data records per content type."""
    recs = expect_non_empty(landing).select("generation", "data_records")
    j = landing.select("generation", "content_type", "size_bytes").join(recs, "generation", "left")
    qs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    agg = j.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("objects"),
        F.percentile_approx("size_bytes", qs, accuracy).alias("s"),
        F.percentile_approx("data_records", qs, accuracy).alias("r"))
    return agg.select("content_type", "objects",
                      *[F.col("s")[i].cast("long").alias(f"size_p{n}") for i, n in enumerate((50, 90, 99))],
                      *[F.col("r")[i].cast("long").alias(f"records_p{n}") for i, n in enumerate((50, 90, 99))])


# ---- object history -----------------------------------------------------------

def object_versions(landing: DataFrame) -> DataFrame:
    """Versions of names landed more than once, in order, with whether the bytes changed.

    Bytes are compared by SHA-256 digest and length, so no object body moves
    through the window.
    """
    meta = landing.select("generation", "bucket", "name", "time_created",
                          F.sha2(F.col("content"), 256).alias("digest"), F.length("content").alias("n"))
    by_name = Window.partitionBy("bucket", "name")
    ordered = by_name.orderBy("time_created", "generation")
    v = (meta.withColumn("versions", F.count(F.lit(1)).over(by_name)).filter(F.col("versions") >= 2)
         .withColumn("version_no", F.row_number().over(ordered).cast("int"))
         .withColumn("previous_generation", F.lag("generation").over(ordered))
         .withColumn("same_content", F.when(F.col("version_no") > 1, (F.lag("digest").over(ordered) == F.col("digest"))
                                            & (F.lag("n").over(ordered) == F.col("n")))))
    return v.select("generation", "bucket", "name", "version_no", "previous_generation", "same_content")


def missing_export_days(landing: DataFrame, bucket: str = "inv-landing-zone", content_type: str = "text/csv") -> DataFrame:
    """Days between the first and last export with no export, and days since the previous one."""
    days = (landing.filter((F.col("bucket") == bucket) & (F.col("content_type") == content_type)
                           & (F.col("size_bytes") > 0))
            .select(utc_date(F.col("time_created")).alias("d")).distinct())
    # One row per export day: the window covers calendar days, not objects.
    nxt = days.withColumn("next_d", F.lead("d").over(Window.orderBy("d")))
    gaps = nxt.filter(F.datediff("next_d", "d") > 1).select(
        "d", F.explode(F.sequence(F.date_add("d", 1), F.date_sub("next_d", 1))).alias("day"))
    return gaps.select("day", F.datediff("day", "d").cast("int").alias("days_since_last"))


def daily_landing_summary(landing: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """Per upload day: objects, bytes, validation passes, accepted loads and rows added."""
    first_seen = F.min("time_created").over(Window.partitionBy("bucket", "name"))
    meta = landing.select("generation", "bucket", "name", "time_created", "size_bytes").withColumn(
        "reloaded", F.col("time_created") > first_seen)
    j = meta.join(object_verdicts(landing, schema_fields), "generation")
    return j.groupBy(utc_date(F.col("time_created")).alias("day")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes"),
        F.count_if(F.col("verdict") == "passed").alias("passed"), F.count_if("accepted").alias("loaded"),
        F.sum(F.when(F.col("accepted"), F.col("rows_loaded")).otherwise(0)).cast("long").alias("rows_loaded"),
        F.count_if("reloaded").alias("reloaded_names"))


OBJECT_VERSIONS_SQL = """
WITH v AS (
  SELECT generation, bucket, name, time_created, sha256(content) AS digest, octet_length(content) AS n,
         count(*) OVER (PARTITION BY bucket, name) AS versions
  FROM landing_files
)
SELECT generation, bucket, name,
       CAST(row_number() OVER w AS INTEGER) AS version_no,
       lag(generation) OVER w AS previous_generation,
       CASE WHEN row_number() OVER w > 1 THEN lag(digest) OVER w = digest AND lag(n) OVER w = n END AS same_content
FROM v WHERE versions >= 2
WINDOW w AS (PARTITION BY bucket, name ORDER BY time_created, generation)
"""

MISSING_EXPORT_DAYS_SQL = """
WITH d AS (
  SELECT DISTINCT CAST(timezone('UTC', time_created) AS DATE) AS d FROM landing_files
  WHERE bucket = 'inv-landing-zone' AND content_type = 'text/csv' AND size_bytes > 0
),
cal AS (
  SELECT CAST(x AS DATE) AS day FROM (SELECT min(d) AS lo, max(d) AS hi FROM d),
       generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(x)
)
SELECT day, CAST(day - (SELECT max(d) FROM d WHERE d < day) AS INTEGER) AS days_since_last
FROM cal WHERE day NOT IN (SELECT d FROM d)
"""


def csv_scan_inferred(landing: DataFrame) -> DataFrame:
    """Per readable export and header column: the type a profiling read infers and its missing cells.

    One parse: every record is flattened into its non-missing cells plus one
    marker carrying its width; one aggregate per (object, column) counts the
    cells each type pattern rejects, and a window over each object's few
    column rows spreads the object's record count and widths to them.
    """
    recs = _profile_cells(parse_objects(landing, "csv", drop_bom=True).filter(F.col("record_no") >= 1))
    is_header = F.col("record_no") == 1
    width = F.size("fields")

    def item(p, name, v, header):
        return F.struct(p.cast("int").alias("p"), name.cast("string").alias("name"), v.cast("string").alias("v"),
                        F.lit(header).alias("h"), width.alias("w"))

    marker_h = F.array(item(F.lit(-1), F.lit(None), F.lit(None), True))
    marker_d = F.array(item(F.lit(-1), F.lit(None), F.lit(None), False))
    header_items = F.transform("fields", lambda f, i: item(i, f, F.lit(None), True))
    data_items = F.filter(F.transform("cells", lambda c, i: item(i, F.lit(None), c, False)),
                          lambda x: x["v"].isNotNull())
    items = F.when(is_header, F.concat(header_items, marker_h)).otherwise(F.concat(data_items, marker_d))
    flat = recs.select("generation", F.explode(items).alias("x")).select("generation", "x.*")
    cell = F.col("v").isNotNull()
    stats = flat.groupBy("generation", "p").agg(
        F.max("name").alias("column_name"),
        F.count_if(cell).alias("present"),
        F.count_if(cell & ~F.col("v").rlike(_INT)).alias("not_int"),
        F.count_if(cell & ~F.col("v").rlike(_NUM)).alias("not_num"),
        F.count_if(cell & ~F.col("v").isin(*_BOOL)).alias("not_bool"),
        F.max(F.when(F.col("h") & (F.col("p") == -1), F.col("w"))).alias("header_width"),
        F.count_if(~F.col("h") & (F.col("p") == -1)).alias("rows"),
        F.max(F.when(~F.col("h") & (F.col("p") == -1), F.col("w"))).alias("max_width"))
    # Per-object values spread over that object's column rows (one per header field).
    obj = Window.partitionBy("generation")
    spread = stats.select(
        "*", F.max("header_width").over(obj).alias("hw"), F.max("rows").over(obj).alias("n"),
        F.max("max_width").over(obj).alias("mw"))
    cols = spread.filter((F.col("p") >= 0) & F.col("hw").isNotNull()
                         & (F.col("mw").isNull() | (F.col("mw") <= F.col("hw"))))
    nulls = F.col("n") - F.col("present")
    t = (F.when(F.col("n") == 0, F.lit("string"))
         .when(F.col("present") == 0, F.lit("double"))
         .when((F.col("not_int") == 0) & (nulls == 0), F.lit("bigint"))
         .when(F.col("not_num") == 0, F.lit("double"))
         .when((F.col("not_bool") == 0) & (nulls == 0), F.lit("boolean"))
         .otherwise(F.lit("string")))
    return cols.select("generation", (F.col("p") + 1).cast("int").alias("position"), "column_name",
                       t.alias("inferred_type"), nulls.cast("long").alias("null_count"))
