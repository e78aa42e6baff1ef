"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randrange(2, 7))) for _ in range(n))


def test_only_near_copies_and_leaking_rows_go(spark, tmp_path):
    rows = [(1, prose(1)), (None, prose(1)), (None, prose(2)), (None, prose(3)), (None, prose(3)), (4, prose(4)), (4, prose(5)), (5, prose(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(2)), (2, prose(5))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for given in (docs, spark.read.parquet(str(tmp_path / "documents.parquet"))):
        kept = corpus_pipeline.keep_one_of_each_group(spark, given, str(tmp_path))
        want = [(1, prose(1)), (None, prose(2)), (None, prose(3)), (4, prose(4)), (4, prose(5))]
        assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))
        clean = corpus_pipeline.drop_benchmark_leaks(spark, given, str(tmp_path))
        want = [r for r in rows if r[1] not in (prose(2), prose(5))]
        assert sorted(map(str, map(tuple, clean.collect()))) == sorted(map(str, want))
