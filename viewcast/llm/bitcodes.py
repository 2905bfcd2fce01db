"""Approximate search for the largest inner products, by randomly rotated one-bit codes.

A vector is split into the mean of all vectors, its distance from there and a direction. The
direction is turned by a random rotation, the same for all, and only the signs of its components are kept:
one bit each. Two numbers correct for what the signs lose: the distance, and how well
the signs fit the direction. With them, the signs give an unbiased estimate of the inner product
with any query, and a bound on its error that holds with high probability.

A search estimates all products of a block and computes the exact ones of the best estimates. Then it computes
those of every vector whose estimate could still reach the ``k``-th of these within its error bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.llm.common import stored, work_dir
from viewcast.llm.vectors import column_sums, finite, matrix, one_row_an_id, search_blocks
from viewcast.plans.common import table

#: Standard errors by which an estimate may be too low before its vector is passed over: about 1 in 44 is.
ERROR_BOUND = 2.0
SEED = 20
#: Times ``k`` vectors that are ranked exactly first, by their estimates.
FIRST_RANKED = 5
#: Queries whose estimates are held at once.
QUERIES_AT_ONCE = 128
#: Relative difference that the order of additions can make.
ROUNDING = 1e-9


def rotation(size: int) -> np.ndarray:
    """A random rotation of vectors of this length, the same on every call."""
    turned, upper = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
    return turned * np.sign(np.diag(upper))


@dataclass(frozen=True)
class OneBitCodes:
    """Coded vectors, and the mean of all vectors of each length.

    ``rows`` has ``id``, ``vector``, ``bits`` (packed signs), ``distance`` from the mean, and ``fit`` of the signs.
    """

    rows: DataFrame
    centres: dict[int, np.ndarray]


def encode(vectors: DataFrame) -> OneBitCodes:
    """Codes of all vectors; those missing, all zero, or with missing or non-finite components get none.

    ``vectors`` has ``id`` and ``vector``. Other columns are ignored, and so are rows without an id.
    """
    vectors = _usable(vectors)
    sizes = dict(vectors.groupBy(F.size("vector")).count().collect())
    centres = {}
    for size, n in sizes.items():
        own = vectors.where(F.size("vector") == size).select("vector")
        centres[size] = column_sums(own, lambda m: m.sum(axis=0), size) / n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations = {size: rotation(size) for size in centres}
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                away = matrix(part.column("vector")) - centres[size]
                distance = np.linalg.norm(away, axis=1)
                turned = away @ rotations[size]
                fit = np.abs(turned).sum(axis=1) / np.sqrt(size) / np.where(distance > 0, distance, 1.0)
                fit[distance == 0] = 1.0
                bits = pa.array([row.tobytes() for row in np.packbits(turned > 0, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, bits, pa.array(distance), pa.array(fit)], names=["id", "vector", "bits", "distance", "fit"])

    rows = vectors.mapInArrow(run, "id long, vector array<double>, bits binary, distance double, fit double")
    return OneBitCodes(rows, centres)


def _usable(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))


def nearest(codes: OneBitCodes, queries: DataFrame, k: int = 20, error_bound: float = ERROR_BOUND) -> DataFrame:
    """For each query, the ``k`` found vectors with the largest inner products, itself excepted.

    ``queries`` has ``id`` and ``vector``; those that ``encode`` would pass over find nothing, and so does a
    query whose length no vector shares. Of queries that share an id, the one with the least vector counts. Scores
    are exact, in double precision; ties go to smaller ids. A larger ``error_bound``
    finds more and computes more exact products. Returns ``query_id, rank, id, score``.
    """
    centres = codes.centres

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"])
        size = vectors.shape[1]
        packed = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(len(ids), -1)
        signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
        distance, fit = rows["distance"].to_numpy(), rows["fit"].to_numpy()
        scale = (distance / fit / np.sqrt(size)).astype(np.float32)
        spread = (error_bound * distance * np.sqrt(np.maximum(1 - fit**2, 0) / max(size - 1, 1)) / fit).astype(np.float32)
        names, points = asked["id"].to_numpy(), matrix(asked["vector"])
        turned = (points @ rotation(size)).astype(np.float32)
        found = []
        for start in range(0, len(names), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            estimates = turned[some] @ signs.T * scale + (points[some] @ centres[size]).astype(np.float32)[:, None]
            estimates[names[some, None] == ids] = -np.inf
            first = np.argpartition(-estimates, min(FIRST_RANKED * k, len(ids)) - 1, axis=1)[:, : FIRST_RANKED * k]
            reach = np.linalg.norm(points[some], axis=1).astype(np.float32)[:, None] * spread
            for name, point, guess, most, best in zip(names[some], points[some], estimates, estimates + reach, first):
                best = best[guess[best] > -np.inf]
                scores = vectors[best] @ point
                worst = np.partition(scores, len(best) - k)[len(best) - k] if len(best) >= k else -np.inf
                rows_left = np.union1d(np.flatnonzero(most >= worst), best)
                rows_left = rows_left[vectors[rows_left] @ point >= worst - ROUNDING * abs(worst)] if worst > -np.inf else best
                scores = np.einsum("ij,j->i", vectors[rows_left], point)
                order = np.lexsort((ids[rows_left], -scores))[:k]
                found.append((np.full(len(order), name), ids[rows_left[order]], scores[order]))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found)))))

    near = search_blocks(codes.rows, one_row_an_id(_usable(queries), "vector"), search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest other vectors found for every twentieth embedding."""
    rows = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    codes = encode(rows)
    codes = OneBitCodes(stored(codes.rows, work_dir(spark, "codes")), codes.centres)
    return nearest(codes, rows.where("id % 20 = 0")).withColumnRenamed("id", "vec_id")
