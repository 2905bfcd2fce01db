"""Exact search for the vectors with the largest inner products, by M-trees.

Vectors are dealt in slices, and each slice becomes one M-tree: pages of routing entries with
a centre, a covering radius and the distance to the parent's centre, down to pages of
vectors with their distances. To make inner products a metric matter, each vector gets
one more component that brings all vectors of a slice to the same length. The order by
distance from a query (whose extra component is zero) is then that by inner product.

A search visits pages by their smallest possible distance and stops when no page can
improve the ``k`` best. Stored parent distances rule out entries by the triangle
inequality before their own distance is computed.

All queries travel to every slice. A task reads the vectors of a slice first, builds their tree, and
searches it for the queries behind them, so it holds one tree at a time. Each search returns at most ``k``
rows, and a window over these picks the final ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.llm.common import stored, work_dir
from viewcast.llm.vectors import matrix
from viewcast.plans.common import table
from viewcast.session import default_partitions

#: Vectors of one tree, on average.
TREE_ROWS = 8192
PAGE = 128
FAN_OUT = 16
#: Allowance for rounding in distance bounds.
SLACK = 1e-6


class MTree:
    """Metric tree over the rows of a matrix; ``ids`` name them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.top = squares.max()
        self.lifted = np.column_stack((vectors, np.sqrt(self.top - squares)))
        self.pages: list[tuple] = []
        centre = self.lifted.mean(axis=0)
        self.root = self._page(np.arange(len(ids)), centre, self._distances(self.lifted, centre))

    @staticmethod
    def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(((points - centre) ** 2).sum(axis=1))

    def _page(self, rows: np.ndarray, centre: np.ndarray, away: np.ndarray) -> int:
        """Adds the page of these rows, whose distances from the page's centre are given."""
        if len(rows) <= PAGE or not away.any():
            self.pages.append((True, rows, away, None, None))
            return len(self.pages) - 1
        pivots = [int(away.argmax())]
        near = self._distances(self.lifted[rows], self.lifted[rows[pivots[0]]])
        side = np.zeros(len(rows), np.int64)
        while len(pivots) < FAN_OUT and near.max() > 0:
            pivots.append(int(near.argmax()))
            own = self._distances(self.lifted[rows], self.lifted[rows[pivots[-1]]])
            side[own < near] = len(pivots) - 1
            near = np.minimum(near, own)
        children, centres, radii = [], [], []
        for n in range(len(pivots)):
            inside = rows[side == n]
            if len(inside):
                middle = self.lifted[inside].mean(axis=0)
                distances = self._distances(self.lifted[inside], middle)
                children.append(self._page(inside, middle, distances) if len(inside) < len(rows) else self._leaf(inside, distances))
                centres.append(middle)
                radii.append(distances.max())
        centres = np.array(centres)
        self.pages.append((False, np.array(children), self._distances(centres, centre), centres, np.array(radii)))
        return len(self.pages) - 1

    def _leaf(self, rows: np.ndarray, away: np.ndarray) -> int:
        self.pages.append((True, rows, away, None, None))
        return len(self.pages) - 1

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best rows not named ``own``; ties go to smaller ids."""
        base = float(query @ query) + self.top
        lifted = np.append(query, 0.0)
        ids, scores, reach = np.empty(0, np.int64), np.empty(0), np.inf
        waiting = [(0.0, self.root, None)]
        while waiting:
            least, page, parent = heapq.heappop(waiting)
            if least > reach:
                break
            leaf, entries, away, centres, radii = self.pages[page]
            if leaf:
                rows = entries if parent is None else entries[np.abs(parent - away) <= reach]
                rows = rows[self.ids[rows] != own]
                ids, scores = np.concatenate((ids, self.ids[rows])), np.concatenate((scores, self.vectors[rows] @ query))
                if len(ids) > k:
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    reach = np.sqrt(max(0.0, base - 2 * scores.min())) + SLACK
                continue
            able = np.arange(len(entries)) if parent is None else np.flatnonzero(np.abs(parent - away) - radii <= reach)
            distances = self._distances(centres[able], lifted)
            for n, distance in zip(able.tolist(), distances.tolist()):
                bound = max(0.0, distance - radii[n] - SLACK)
                if bound <= reach:
                    heapq.heappush(waiting, (bound, int(entries[n]), distance))
        return ids, scores


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Searches every slice; rows ``slice, size, asks, id, vector`` come sorted, each slice's vectors before its queries."""
    now, tree, rows = None, None, []
    for batch in batches:
        keys = np.column_stack([batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in range(3)])
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))) if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            *own, asks = keys[start].tolist()
            if own != now:
                now, tree, rows = own, None, []
            part = batch.slice(start, end - start)
            ids, vectors = part.column(3).to_numpy(), matrix(part.column(4))
            if not asks:
                rows.append((ids, vectors))
                continue
            if rows:
                tree, rows = MTree(*map(np.concatenate, zip(*rows))), []
            if tree is not None:
                found = [tree.search(vector, name, k) for name, vector in zip(ids.tolist(), vectors)]
                names = np.repeat(ids, [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names, *map(np.concatenate, zip(*found)))], names=["query_id", "id", "score"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query, the ``k`` vectors with the largest inner products, itself excepted.

    Both tables have ``id`` and ``vector`` (an array of numbers). Missing vectors, and those with
    missing or non-finite components, take no part; neither do pairs of different length. Exact
    for whole-number components with products below 2^53. Ties go to smaller ids. Repeated
    ids are separate candidates, and a query skips all rows of its own id. Returns
    ``query_id, rank, id, score``.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "nearest")

    def usable(df: DataFrame) -> DataFrame:
        fit = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        return df.select("id", F.col("vector").cast("array<double>").alias("vector")).where(F.col("vector").isNotNull() & F.col("id").isNotNull() & F.forall("vector", fit) & (F.size("vector") > 0))

    points = stored(usable(vectors).withColumn("row", F.monotonically_increasing_id()), f"{folder}/vectors")
    slices = max(1, -(-points.count() // TREE_ROWS))
    placed = points.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int")).withColumn("asks", F.lit(0))
    asked = usable(queries).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).withColumn("asks", F.lit(1))
    both = placed.drop("row").unionByName(asked).select("slice", F.size("vector").alias("size"), "asks", F.col("id").cast("long").alias("id"), "vector")
    sorted_rows = both.repartition(max(slices, default_partitions(spark)), "slice").sortWithinPartitions("slice", "size", "asks")
    near = sorted_rows.mapInArrow(lambda batches: _search(batches, k), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, on whole-number components."""
    rows = table(spark, data_dir, "embeddings")
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(256 * x).cast("double")))
    rows = rows.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = top_products(rows, rows.where("id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
