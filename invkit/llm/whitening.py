"""Whitening of embeddings: uncorrelated components of unit variance.

Means and covariances are sums over all vectors, made in the tasks that read
them. Only the sums, as many numbers as a vector's dimensions squared, come
together, and the covariance's eigenvectors are found from them (``eigen``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invkit.llm.eigen import largest
from invkit.session import bound_batches

#: Components kept.
COMPONENTS = 32


@dataclass(frozen=True)
class Moments:
    """Number, sums per dimension and covariance (divisor ``n``) of some vectors."""

    n: int
    sums: list
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into components: ``(x - mean) @ matrix``. ``variances`` fall; ``explained`` are their shares of the total."""

    moments: Moments
    variances: np.ndarray
    matrix: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        return self.variances / np.trace(self.moments.covariance)


def is_whole(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < infinite)), F.lit(False))


def of_one_length(vectors: DataFrame, column: str = "vector") -> DataFrame:
    """The rows whose vectors have the most frequent length above 0; of equally frequent ones the greatest."""
    lengths = vectors.filter(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    best = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.filter(F.size(column) == (best["length"] if best else 0))


def _rows(column: pa.Array) -> np.ndarray:
    """A batch of vectors of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def moments(vectors: DataFrame, column: str = "vector") -> Moments:
    """Moments of all vectors in ``column``, whole ones of one length. Sums of integers are exact."""
    bound_batches(vectors.sparkSession)
    vectors = vectors.select(column)
    kind = vectors.schema[column].dataType.elementType.simpleString()
    kind = kind if kind == "bigint" else "double"

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for rows in (_rows(b.column(0)) for b in batches if len(b)):
            n, total = n + len(rows), rows.sum(axis=0) + (0 if total is None else total)
        if n:
            yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(len(total)), pa.int64()), "n": pa.array([n] * len(total)), "sum": total})

    sums = vectors.mapInArrow(summed, f"at bigint, n bigint, sum {kind}").groupBy("at").agg(F.sum("n"), F.sum("sum")).orderBy("at").collect()
    if not sums:
        return Moments(0, [], np.empty((0, 0)))
    n, size = sums[0][1], len(sums)
    mean = np.array([s[2] / n for s in sums])

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for rows in (_rows(b.column(0)) - mean for b in batches if len(b)):
            total += rows.T @ rows
        at = np.triu_indices(size)
        yield pa.RecordBatch.from_pydict({"at": at[0] * size + at[1], "sum": total[at]})

    parts = vectors.mapInArrow(multiplied, "at bigint, sum double").groupBy("at").agg(F.sum("sum")).collect()
    upper = np.zeros(size * size)
    upper[[r[0] for r in parts]] = [r[1] / n for r in parts]
    upper = upper.reshape(size, size)
    return Moments(n, [s[2] for s in sums], upper + np.triu(upper, 1).T)


def fit(vectors: DataFrame, column: str = "vector", components: int = COMPONENTS) -> Whitening:
    """Find the ``components`` directions of greatest variance among all vectors.

    Directions without variance are left out: equal vectors, and a table
    without any, give no components.
    """
    found = moments(vectors, column)
    variances, directions = largest(found.covariance, components)
    return Whitening(found, variances, directions / np.sqrt(variances))


def whiten(vectors: DataFrame, by: Whitening, column: str = "vector", to: str = "whitened") -> DataFrame:
    """``vectors`` with the array ``to`` of components in the place of ``column``. Repeated rows and other columns stay."""
    bound_batches(vectors.sparkSession)
    others = [f for f in vectors.schema if f.name != column]
    mean, matrix = by.moments.mean, by.matrix

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_rows(batch.column(0)) - mean) @ matrix if len(batch) else np.empty((0, matrix.shape[1]))
            ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(found.ravel())), *batch.columns[1:]],
                                             [to, *[f.name for f in others]])

    kinds = ", ".join([f"`{to}` array<double>", *[f"`{f.name}` {f.dataType.simpleString()}" for f in others]])
    return vectors.select(column, *[f.name for f in others]).mapInArrow(run, kinds)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """How far the covariance of whitened vectors, measured on all of them, is from the identity: its largest entry's distance."""
    found = moments(whitened, column).covariance
    return float(np.abs(found - np.eye(len(found))).max(initial=0.0))
