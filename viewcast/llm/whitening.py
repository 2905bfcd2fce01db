"""Whitening: uncorrelated components of unit variance for a table of vectors.

The covariance is that of the distinct vectors, so that copies carry no extra weight. Vectors are whole
numbers and are centred by their rounded mean before they are multiplied, so all sums are exact
and do not depend on how rows are dealt over tasks.

The driver factors only the scatter matrix, whose size is that of one vector squared: a Cholesky
factorisation that takes the largest remaining variance first, then Jacobi rotations of the factor's
columns until they are at right angles. Their squared lengths are the eigenvalues and
their directions the components; the covariance itself is never diagonalised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.llm.common import stored, work_dir
from viewcast.llm.vectors import column_sums, finite, matrix, scaled
from viewcast.plans.common import table

#: Share of the largest variance below which what remains counts as rounding.
RANK_TOLERANCE = 1e-12
SWEEPS = 60


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T`` equal to ``scatter``, with one column for each of its ranks.

    Each step takes the row with the largest remaining variance. With its rows in that order ``L`` is lower triangular.
    """
    left = np.diag(scatter).astype(float)
    factor = np.zeros((len(scatter), 0))
    least = RANK_TOLERANCE * max(left.max(initial=0.0), 0.0)
    taken = np.zeros(len(scatter), bool)
    while not taken.all():
        pivot = int(np.where(taken, -np.inf, left).argmax())
        if left[pivot] <= least:
            break
        column = np.where(taken, 0.0, scatter[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[pivot] = np.sqrt(left[pivot])
        taken[pivot] = True
        factor = np.column_stack((factor, column))
        left = left - column**2
    return factor


def jacobi_columns(factor: np.ndarray) -> np.ndarray:
    """Rotates pairs of columns until all are at right angles, and sorts them by falling length.

    ``factor @ factor.T`` stays the same. Every round turns disjoint pairs at once; a sweep of rounds meets all pairs.
    """
    columns = factor.copy()
    n = columns.shape[1]
    ring = np.arange(n + n % 2)
    for _ in range(SWEEPS):
        turned = False
        for _ in range(len(ring) - 1):
            a, b = ring[: len(ring) // 2], ring[len(ring) // 2 :][::-1]
            a, b = a[(a < n) & (b < n)], b[(a < n) & (b < n)]
            p, q = columns[:, a], columns[:, b]
            pp, qq, pq = (p * p).sum(axis=0), (q * q).sum(axis=0), (p * q).sum(axis=0)
            skew = np.abs(pq) > np.finfo(float).eps * np.sqrt(pp * qq)
            if skew.any():
                turned = True
                slope = (qq - pp) / (2 * np.where(skew, pq, 1.0))
                tangent = np.where(skew, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
                cosine = 1 / np.hypot(1.0, tangent)
                columns[:, a], columns[:, b] = cosine * (p - tangent * q), cosine * (tangent * p + q)
            ring = np.concatenate((ring[:1], ring[-1:], ring[1:-1]))
        if not turned:
            break
    return columns[:, np.argsort(-(columns**2).sum(axis=0), kind="stable")]


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation. ``sums`` are the fitted vectors' exact sums, ``components`` unit columns by falling eigenvalue."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact ``sum((n * x - sums)^2)`` of each row; None above the range of 64 bits."""
        top, most = float(np.abs(vectors).max(initial=0)), float(np.abs(self.sums).max())
        kind = np.int64 if len(self.sums) * top * max(top, most) < 2.0**62 else object
        whole, sums = vectors.astype(kind), self.sums.astype(np.int64)
        squares, products = (whole * whole).sum(axis=1).astype(object), (whole @ sums.astype(kind)).astype(object)
        values = self.n**2 * squares - 2 * self.n * products + int((sums.astype(object) ** 2).sum())
        return [v if v < 2**63 else None for v in values.tolist()]


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """Fits the first components to a table with one column of whole-number vectors of one length.

    Fewer are fitted where the vectors vary in fewer directions, and None is returned where they do not vary.
    Exact while sums and sums of squares stay below 2^53.
    """
    first = distinct.first()
    if first is None:
        return None
    size = len(first[0])
    with_count = column_sums(distinct, lambda m: np.append(m.sum(axis=0), len(m)), size + 1)
    n, sums = int(with_count[-1]), with_count[:-1]
    middle = np.round(sums / n)

    def products(vectors: np.ndarray) -> np.ndarray:
        away = vectors - middle
        return (away.T @ away).ravel()

    rest = sums - n * middle
    scatter = column_sums(distinct, products, size * size).reshape(size, size) - np.outer(rest, rest) / n
    columns = jacobi_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((columns**2).sum(axis=0))[:components]
    if not len(lengths):
        return None
    return Whitening(n, sums, lengths**2 / n, columns[:, :components] / lengths, float(np.trace(scatter)) / n)


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest absolute difference between the covariance of the whitened vectors and the identity."""
    size = len(model.eigenvalues)

    def products(vectors: np.ndarray) -> np.ndarray:
        white = np.column_stack((model.apply(vectors), np.ones(len(vectors))))
        return (white.T @ white).ravel()

    sums = column_sums(distinct, products, (size + 1) ** 2).reshape(size + 1, size + 1) / model.n
    covariance = sums[:size, :size] - np.outer(sums[size, :size], sums[size, :size])
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """The first whitened components of every vector, fitted to the table's distinct vectors.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers. Missing and empty vectors, and those with missing components,
    take no part; neither do lengths other than the most frequent one (the shorter of equally frequent ones). Repeated
    and missing ids are kept as they are. Without any variance the result is empty.

    Returns ``id, component`` (from 1), ``n`` (distinct vectors), ``deviation`` (exact squared distance from the
    mean, times n squared; null above 64 bits), ``whitened``, ``explained`` (share of all variance) and ``identity_error``.
    """
    spark = vectors.sparkSession
    schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"))
    rows = rows.where(F.coalesce((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()), F.lit(False)))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == usual["size"])
    distinct = stored(rows.select("vector").distinct(), work_dir(spark, "whitening"))
    model = fit(distinct, components)
    if model is None:
        return spark.createDataFrame([], schema)
    error = identity_error(distinct, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.eigenvalues)
        for batch in batches:
            if batch.num_rows:
                whole = matrix(batch.column(1), np.int64)
                rows = np.repeat(np.arange(len(whole)), size)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(whole))),
                        pa.array(np.full(len(rows), model.n)),
                        pa.array(model.deviations(whole), pa.int64()).take(pa.array(rows)),
                        pa.array(model.apply(whole).ravel()),
                        pa.array(np.tile(model.eigenvalues / model.total_variance, len(whole))),
                        pa.array(np.full(len(rows), error)),
                    ],
                    names=[field.split()[0] for field in schema.split(", ")],
                )

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four whitened components of every embedding, in steps of 1/256."""
    rows = table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    found = whiten(rows.select(F.col("vec_id").alias("id"), scaled(F.col("embedding"), 256).alias("vector")))
    return found.withColumnRenamed("id", "vec_id")
