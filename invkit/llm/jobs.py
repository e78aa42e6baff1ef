"""Ready-to-run corpus jobs: each takes a session and the folder of tables, and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invkit.llm import (
    decontamination,
    license_scan,
    merkle_manifest,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    simhash_dedup,
    substring_dedup,
    token_counts,
    url_filter,
    warc_archive,
    whitening,
)
from invkit.llm.shared import materialize
from invkit.session import fresh_dir
from invkit.sources.tables import read_table

#: Tokens of a model's context.
CONTEXT_TOKENS = 2048
#: Hosts and paths decided by hand, before any pattern.
SITE_RULES = [
    url_filter.Rule("net/", "block"), url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"), url_filter.Rule("org/fr/", "allow"),
]


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """JSON text of a tokenizer in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def classify_quality(spark: SparkSession, d: str) -> DataFrame:
    """Score every document for quality with a model learned from the labelled ones."""
    scored = quality_classifier.classify(read_table(spark, d, "documents"), read_table(spark, d, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def near_duplicate_groups(spark: SparkSession, d: str) -> DataFrame:
    """Give every document the group of near duplicates that its fingerprint links it to."""
    groups = simhash_dedup.near_duplicates(read_table(spark, d, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, d: str) -> DataFrame:
    """Count the words of every document that lie in passages of benchmark items, and name the items by a digest."""
    found = decontamination.benchmark_overlaps(read_table(spark, d, "documents"), read_table(spark, d, "benchmark"))
    hit = decontamination.covered_words(F.col("spans"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("pii", lambda s: s["kind"].isin(kinds))


def personal_data(spark: SparkSession, d: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    base = ["email", "ip", "card", "phone"]
    found = pii.find_personal_data(read_table(spark, d, "documents").select("doc_id", "text"))
    counts = [F.size(_of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kinds(base)), 256).alias("base_sha256"),
                        _listed(F.col("pii")).alias("spans"))


def packed_sequences(spark: SparkSession, d: str) -> DataFrame:
    """Pack all documents into sequences and return where each piece lies, with a checksum of its ids."""
    return packing.pack(read_table(spark, d, "documents"), tokenizer_definition(), with_ids=False)


def document_tokens(spark: SparkSession, d: str) -> DataFrame:
    """Count the tokens of every document and flag those longer than a model's context."""
    counts = token_counts.count_tokens(read_table(spark, d, "documents"), tokenizer_definition())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def rule_based_quality(spark: SparkSession, d: str) -> DataFrame:
    """Measure every document, and keep those that the weighed quality rules find good."""
    return quality_rules.judge(read_table(spark, d, "documents")).select(
        "doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "quality")


def url_verdicts(spark: SparkSession, d: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = url_filter.judge_urls(read_table(spark, d, "pages").select("page_id", "url"), SITE_RULES + url_filter.PATTERNS)
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")


def page_archive(spark: SparkSession, d: str) -> DataFrame:
    """Archive all pages as WARC records, read the archive back and describe each record."""
    root = fresh_dir(spark, "page_archive")
    warc_archive.archive_pages(read_table(spark, d, "pages"), root)
    return warc_archive.read_archive(spark, root).select(
        "page_id", "payload_bytes", F.col("payload_sha1").alias("payload_digest"), "record_type", "refers_to")


def license_notices(spark: SparkSession, d: str) -> DataFrame:
    """Find the licence notices in every document."""
    return license_scan.find_licenses(read_table(spark, d, "documents"))


def dataset_manifest(spark: SparkSession, d: str) -> DataFrame:
    """Give every document its digest and proof in a manifest of the table, and check copies of the documents by them.

    The copies of half of the documents have lost their line breaks, as a
    faulty transfer would leave them; the manifest must tell which ones changed.
    """
    docs = read_table(spark, d, "documents")

    def digest(text: Column) -> Column:
        return merkle_manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    text = F.col("text").cast("string")
    harmed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copy = F.when(harmed & F.contains(text, F.lit("\n")), digest(F.replace(text, F.lit("\n"), F.lit(""))))
    found = merkle_manifest.manifest(docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("key"), digest(text).alias("leaf"),
                                                 F.struct("doc_id", copy.alias("copy")).alias("row")))
    again = merkle_manifest.folded(F.coalesce("row.copy", "leaf"), F.col("path"))
    return found.select("row.doc_id", "leaf", "subroot", "root", merkle_manifest.path_digest(F.col("path")).alias("proof_sha256"),
                        again.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, d: str) -> DataFrame:
    """Turn all embeddings into uncorrelated components of unit variance, one row each.

    Entries are counted in whole 64ths, so that sums over all vectors, and each
    vector's ``deviation`` from them, are exact. A deviation beyond the range of
    BIGINT is NULL.
    """
    counted = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = read_table(spark, d, "embeddings").filter(whitening.is_whole(F.col("embedding"))).select("vec_id", counted.alias("vector"))
    rows = whitening.of_one_length(materialize(rows, "counted_embeddings"))
    found = whitening.fit(rows)
    n, sums = F.lit(found.moments.n).cast("bigint"), F.lit(found.moments.sums).cast("array<bigint>")
    apart = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, v: F.try_add(total, F.try_multiply(v, v)))
    whitened = whitening.whiten(rows.withColumn("deviation", deviation), found)
    shares, error = F.lit(found.explained.tolist()).cast("array<double>"), whitening.identity_error(whitened.select("whitened"))
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))


def repeated_passages_removed(spark: SparkSession, d: str) -> DataFrame:
    """Remove from every document the passages that an earlier one has, and name what stays by a digest."""
    kept = substring_dedup.remove_repeated(read_table(spark, d, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
