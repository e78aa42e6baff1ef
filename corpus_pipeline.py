"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the one before kept and the
folder of tables. All but the last return the columns of ``documents``. Every
stage's result is written before the next one reads it, so a lost executor
costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invkit.llm import decontamination, packing, pii, quality_classifier, simhash_dedup
from invkit.llm.jobs import tokenizer_definition
from invkit.llm.shared import broadcast_if_small, materialize
from invkit.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled ones among ``docs``."""
    scored = quality_classifier.classify(docs, read_table(spark, sf_dir, "labels"))
    return scored.filter("predicted = 1").select(*docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number that no two rows share and that stays the same however often ``docs`` is read.

    It is made of a row's file and its place there. ``docs`` are rows of
    Parquet files, each at most once; what comes from elsewhere is written first.
    """
    if not docs.inputFiles():
        docs = materialize(docs, "keyed_documents")
    place = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    paths = sorted(r[0] for r in place.select("_file").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), "_number long, _file string")
    row = F.shiftleft("_number", 38).bitwiseOR(F.col("_index"))
    return place.join(F.broadcast(files), "_file").select(*docs.columns, row.alias("_row"))


def _without(keyed: DataFrame, rows: DataFrame, label: str) -> DataFrame:
    """The documents whose row is not among ``rows``."""
    return keyed.join(broadcast_if_small(rows, label), "_row", "left_anti").drop("_row")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id of every group of near duplicates.

    Only near copies go: rows that share an id but not a text stay, and so do
    those without an id. A row without one is kept only if its whole group has none.
    """
    keyed = with_row_key(docs)
    groups = simhash_dedup.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(keyed.select("_row", "doc_id"), "_row")
    groups = materialize(groups, "groups_of_rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(F.col("first._row").alias("_row"))
    return _without(keyed, groups.join(kept, "_row", "left_anti").select("_row"), "surplus_documents")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that hold a passage of a benchmark item, and no others."""
    keyed = with_row_key(docs)
    found = decontamination.benchmark_overlaps(
        keyed.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return _without(keyed, found.filter(F.size("spans") > 0).select(F.col("doc_id").alias("_row")), "leaking_documents")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in the place of each piece of it, and count characters anew."""
    masked = pii.redact(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(length))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences, ids included."""
    return packing.pack(docs, tokenizer_definition())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
