"""Whitening and its eigenvalue solver against dense linear algebra."""

from __future__ import annotations

import numpy as np
import pytest

from invkit.llm import eigen, jobs, whitening


def of_rank(seed: int, size: int, rank: int) -> np.ndarray:
    some = np.random.default_rng(seed).standard_normal((size, rank)) * 10.0 ** (seed % 7 - 3)
    return some @ some.T


@pytest.mark.parametrize("matrix", [*[of_rank(i, 5 * i + 2, 3 * i + 2) for i in range(9)], np.eye(40), np.zeros((3, 3)), np.array([[2.0]]),
                                    np.diag([5.0] * 20 + [3.0] * 20 + [1.0]), np.empty((0, 0))])
def test_largest_eigenvalues_equal_a_full_solution(matrix):
    values, vectors = eigen.largest(matrix, 32)
    want = np.linalg.eigvalsh(matrix)[::-1][:len(values)] if len(matrix) else np.empty(0)
    assert len(values) == min(32, np.linalg.matrix_rank(matrix) if len(matrix) else 0)
    assert np.allclose(values, want, rtol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * max(want, default=0))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_embeddings(spark, tmp_path):
    pick = np.random.default_rng(1)
    vectors = (pick.standard_normal((400, 6)) @ pick.standard_normal((6, 6))).round(3)
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "again"), (None, vectors[8].tolist(), "no id")]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    given = spark.createDataFrame(rows + [(1000 + i, v, "odd") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, whitened string")
    given.repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = jobs.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(64 * np.array([v for _, v, _ in rows])).astype(int) + 1_000_000
    assert len(got) == 6 * len(rows) and {r.n for r in got} == {len(rows)}
    assert {r.identity_error < 1e-9 for r in got} == {True}
    apart = len(rows) * x - x.sum(axis=0)
    assert sorted({(str(r.vec_id), r.deviation) for r in got}) == sorted({(str(i), int((a ** 2).sum())) for (i, *_), a in zip(rows, apart)})
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = np.abs((x - x.mean(axis=0)) @ directions / np.sqrt(values))[:, ::-1]
    for r in got:
        at = next(i for i, (vec_id, *_) in enumerate(rows) if vec_id == r.vec_id)
        assert abs(abs(r.whitened) - want[at, r.component - 1]) < 1e-8
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(i, [1.0, 2.0]) for i in range(5)]])
def test_vectors_without_variance_have_no_components(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_other_columns_stay(spark):
    given = spark.createDataFrame([("a", [1.0, 0.0], 1), ("b", [0.0, 1.0], 2), ("c", [3.0, 1.0], 3)], "n string, vector array<double>, `x y` int")
    found = whitening.whiten(given, whitening.fit(given, components=1))
    assert found.columns == ["whitened", "n", "x y"] and {len(r.whitened) for r in found.collect()} == {1}
