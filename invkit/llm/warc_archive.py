"""A content-addressed archive of WARC records.

Two tables make up an archive. ``payloads`` holds the bytes of each distinct
payload once, under their SHA-256 digest. ``records`` holds the exact headers
of every record and the digest of its payload. Joined on the digest, they give
back the original records byte by byte; stored bytes that no longer match
their digest raise an error, and so do headers that no longer fit their record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of at least so many bytes are referred to when they repeat.
REVISIT_FROM = 1000
#: Profile of records that refer to an earlier equal payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; those whose value is NULL are left out."""
    each = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")) for name, value in fields]
    return F.concat_ws("", *each)


def _record_id(page_id: Column, payload_digest: Column) -> Column:
    digest = F.md5(F.concat_ws(" ", page_id.cast("string"), payload_digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _with_digests(pages: DataFrame, html: str) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and its length and digests."""
    body = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    return pages.select("page_id", F.col("url").cast("string").alias("url"), body.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("payload_sha256"), F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"))


def archive_pages(pages: DataFrame, root: str, date: str = "1970-01-01T00:00:00Z", html: str = "html") -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new archive under ``root``.

    The payload is the page in UTF-8; NULL is an empty page. Of the records
    with equal payloads of at least ``REVISIT_FROM`` bytes, the one with the
    largest ``page_id`` is a ``response`` and the others ``revisit`` it;
    smaller ones are all responses. Rows that repeat the largest id are all
    responses, and so are rows of a payload that no row with an id has; a row
    without an id revisits one with an id. ``date`` is written to every record.
    """
    digested = _with_digests(pages, html)
    owners = (digested.filter(F.col("size") >= REVISIT_FROM).groupBy("payload_sha256").agg(F.max("page_id").alias("owner")))
    joined = digested.drop("payload").join(owners, "payload_sha256", "left")
    refers = F.when(F.col("owner").isNotNull() & ~F.col("owner").eqNullSafe(F.col("page_id")), F.col("owner"))
    records = joined.withColumn("refers_to", refers).withColumn(
        "record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    records = records.withColumn("http_header", http)
    revisits = F.col("refers_to").isNotNull()
    length = F.octet_length("http_header") + F.when(revisits, 0).otherwise(F.col("size"))
    header = F.concat(F.lit("WARC/1.1\r\n"), _lines(
        ("WARC-Type", F.col("record_type")), ("WARC-Record-ID", _record_id(F.col("page_id"), F.col("payload_sha256"))),
        ("WARC-Date", date), ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Profile", F.when(revisits, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisits, _record_id(F.col("refers_to"), F.col("payload_sha256")))),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", length.cast("string"))), F.lit("\r\n"))
    records.select("page_id", "url", "refers_to", header.alias("warc_header"), "http_header",
                   "payload_sha256").write.parquet(f"{root}/records")
    # Equal payloads are merged before they are shuffled.
    (digested.groupBy("payload_sha256").agg(F.first("payload").alias("payload")).write.parquet(f"{root}/payloads"))


def _field(name: str) -> Column:
    """A field's value in the stored header, '' where it has none."""
    return F.regexp_extract("warc_header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every record of an archive with its ``payload``, checked against its digest.

    ``record_type`` is read from the stored header. It raises an error if the
    header's length, payload digest or reference is not that of the record:
    the HTTP header and, unless it is a revisit, the payload.

    Also ``payload_bytes`` and ``payload_sha1``, computed from the stored
    bytes, and ``block``, the record's content. Columns that are not selected
    cost nothing; the checks need the payload's length and digest only, so
    they don't send its bytes through the join.
    """
    stored = spark.read.parquet(f"{root}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("payload_sha256"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("archived payload does not match its digest "), F.col("payload_sha256"))))
    stored = stored.select("payload_sha256", intact.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_sha1"))
    joined = spark.read.parquet(f"{root}/records").join(stored, "payload_sha256")
    revisit = _field("WARC-Type") == "revisit"
    length = F.octet_length("http_header") + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    refers = F.when(revisit, _record_id(F.col("refers_to"), F.col("payload_sha256"))).otherwise("")
    fits = (_field("WARC-Type").isin("response", "revisit") & (_field("Content-Length") == length.cast("string")) & (_field("WARC-Refers-To") == refers)
            & (_field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), F.col("payload_sha1"))))
    checked = F.when(fits, _field("WARC-Type")).otherwise(
        F.raise_error(F.concat(F.lit("archived header does not fit its record: "), F.col("warc_header"))))
    content = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    return joined.withColumn("record_type", checked).withColumn("block", F.concat(F.col("http_header").cast("binary"), content))


def export_warc(spark: SparkSession, root: str, path: str, compression: str = "gzip") -> None:
    """Write the records of an archive as WARC files, which any WARC reader opens."""
    # The two line ends that close a record are the writer's separator.
    whole = F.concat(F.col("warc_header").cast("binary"), F.col("block")).cast("string")
    read_archive(spark, root).filter(F.col("record_type").isNotNull()).select(whole).write.option("lineSep", "\r\n\r\n").option("compression", compression).text(path)
