"""Series that rise and fall together, found through an index of random projections.

The sides on which a series lies of some random planes form its code. Sorted by code, the series are
cut into blocks of about ``block_rows``, and only those of one block are compared. Series that correlate
often share the start of their codes, so every further order of the series, by other planes, finds more
of the pairs. The number of orders follows from the number of blocks and the share of pairs to be found.

Every order sends all series through a shuffle. They travel as their packed views, which are small whole
numbers for the most part, and a block works out its steps again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Series that are compared with each other in one go: about 36 MB of steps for 18 months of days.
BLOCK_ROWS = 8192
#: Share of the pairs at the least correlation that the index is laid out to find; closer pairs are found more often.
RECALL = 0.95
PLANES = 24
_ROWS_AT_ONCE = 512


def orders_needed(blocks: int, least: float, recall: float = RECALL) -> int:
    """Orders by independent planes after which a pair of correlation ``least`` has shared a block with chance ``recall``."""
    if blocks == 1:
        return 1
    same_side = 1 - acos(least) / pi
    return ceil(log(1 - recall) / log(1 - same_side ** (log2(blocks) + 1)))


def daily_steps(values: np.ndarray) -> np.ndarray:
    """Changes of ``ln(views + 1)`` from day to day, one row per series, NaN counting as the last known value."""
    last = np.maximum.accumulate(np.where(np.isnan(values), 0, np.arange(values.shape[1])), axis=1)
    return np.nan_to_num(np.diff(np.log1p(np.take_along_axis(values, last, axis=1)), axis=1))


def scaled_steps(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the series that move at all, and their steps scaled so that products are correlations."""
    steps = daily_steps(values)
    moving = np.flatnonzero(np.ptp(steps, axis=1) > 1e-12)
    steps = steps[moving] - steps[moving].mean(axis=1, keepdims=True)
    return moving, steps / np.linalg.norm(steps, axis=1, keepdims=True)


def packed(values: np.ndarray) -> bytes:
    """The values without loss, bytes of equal weight side by side and compressed."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, days: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * days, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, days).T).view(np.float64).ravel()


def encode_steps(series: DataFrame, orders: int, key: str = "page") -> DataFrame:
    """``key, codes, days, views``: places in each order from 0 to 1, the number of days, and the packed values.

    Series whose steps are all equal are left out. Series with equal codes are spread by a hash of the key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            moving, steps = scaled_steps(values)
            if planes is None:
                planes = np.random.default_rng(0).standard_normal((steps.shape[1], orders * PLANES))
            sides = (steps @ planes > 0).reshape(len(moving), orders, PLANES)
            spread = batch.column(1).to_numpy()[moving, None] * 0.5**PLANES
            codes = sides @ 0.5 ** np.arange(1, PLANES + 1) + spread
            codes = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), codes.shape[1]).cast(pa.list_(pa.float64()))
            days = pa.array(np.full(len(moving), values.shape[1], np.int32))
            views = pa.array([packed(np.ascontiguousarray(values[n], np.float64)) for n in moving], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(moving)), codes, days, views], names=[key, "codes", "days", "views"])

    spread = (F.xxhash64(key) / F.lit(2.0**64) + 0.5).alias("spread")
    return series.select(key, spread, "values").mapInArrow(run, f"`{key}` string, codes array<double>, days int, views binary")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Keys and steps of each block of rows ``block, key, days, views`` that come sorted by block; a block may cross batches."""
    now, keys, views = None, [], []
    for batch in chain(batches, [None]):
        numbers = np.array([-1]) if batch is None else batch.column(0).to_numpy()
        starts = np.flatnonzero(np.diff(numbers, prepend=-2)) if len(numbers) else []
        for start, end in zip(starts, [*starts[1:], len(numbers)]):
            if numbers[start] != now and keys:
                yield pa.concat_arrays(keys), np.concatenate([scaled_steps(v)[1] for v in views])
                keys, views = [], []
            now = numbers[start]
            if batch is not None:
                part = batch.slice(start, end - start)
                keys.append(part.column(1))
                views.append(np.stack([unpacked(data.as_buffer(), days) for days, data in zip(part.column(2).to_pylist(), part.column(3))]))


def related_series(encoded: DataFrame, blocks: int, least: float, top: int, key: str = "page") -> DataFrame:
    """For each series the ``top`` others that correlate most with it, at ``least`` or more: ``key, other, correlation``.

    ``encoded`` comes from ``encode_steps`` and is read twice. Every correlation returned is exact; a pair that never shares
    a block is missed. Each task holds one block at a time, whatever the number of equal or similar series.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, steps in _blocks(batches):
            for first in range(0, len(steps), _ROWS_AT_ONCE):
                close = steps[first : first + _ROWS_AT_ONCE] @ steps.T
                rows = np.arange(len(close))
                close[rows, first + rows] = -1
                best = np.argpartition(-close, min(top, len(steps)) - 1, axis=1)[:, :top]
                found = np.take_along_axis(close, best, axis=1)
                row, column = np.nonzero(found >= least)
                columns = [keys.take(pa.array(first + row)), keys.take(pa.array(best[row, column])), pa.array(np.minimum(found[row, column], 1.0))]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "other", "correlation"])

    shares = [n / blocks for n in range(1, blocks)]
    placed = encoded.select(key, "days", "views", F.posexplode("codes").alias("order", "code"))
    block = F.lit(0)
    if shares:
        cuts = encoded.select(F.posexplode("codes").alias("order", "code")).groupBy("order").agg(F.percentile_approx("code", shares, 100 * blocks).alias("cuts"))
        placed = placed.join(F.broadcast(cuts), "order")
        block = F.size(F.filter("cuts", lambda cut: cut < F.col("code")))
    placed = placed.select((F.col("order") * blocks + block).cast("long").alias("block"), key, "days", "views")
    pairs = placed.repartition("block").sortWithinPartitions("block").mapInArrow(compare, f"`{key}` string, other string, correlation double")
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("correlation"), "other"))
    once = pairs.groupBy(key, "other").agg(F.max("correlation").alias("correlation"))
    return once.withColumn("rank", rank).where(F.col("rank") <= top).drop("rank")
