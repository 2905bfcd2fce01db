"""Shared helpers for operators on embedding vectors: cleaning, sums, and searches by blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.session import default_partitions

#: Rows and queries that meet in one call of a blockwise search. Larger blocks move less data, smaller ones need less memory.
SLICE_ROWS = 16_384
GROUP_QUERIES = 1_024


def finite(vector: Column) -> Column:
    """Whether an array is known, not empty, and holds only finite numbers."""
    known = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & known, F.lit(False))


def scaled(vector: Column, factor: int) -> Column:
    """Whole numbers ``floor(factor * x)`` of an array's components."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(factor * x))


def matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """The arrays of a column, all of one length, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def column_sums(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Adds up ``values(matrix)``, an array of ``size`` numbers, over all vectors, which have one length.

    Every task adds up its own rows first; the driver receives ``size`` numbers, however many rows there are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += values(matrix(batch.column(0)))
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], names=["cell", "value"])

    parts = vectors.mapInArrow(add, "cell int, value double")
    sums = np.zeros(size)
    for cell, value in parts.groupBy("cell").agg(F.sum("value")).collect():
        sums[cell] = value
    return sums


def one_row_an_id(queries: DataFrame, *columns: str) -> DataFrame:
    """Of rows that share an ``id``, the one with the least values of the other columns."""
    return queries.groupBy("id").agg(F.min(F.struct(*columns)).alias("least")).select("id", "least.*")


def search_blocks(
    rows: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    slice_rows: int = SLICE_ROWS,
    group_queries: int = GROUP_QUERIES,
) -> DataFrame:
    """Calls ``search(rows, queries)`` for every block of rows with every block of queries.

    Both tables have ``id`` and ``vector``; only vectors of equal length meet. Blocks are dealt by
    hashes of the ids, so that a lost task finds the same ones again. Their sizes do not grow with the tables.
    """

    tasks = default_partitions(rows.sparkSession)

    def dealt(df: DataFrame, block: str, size: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(size)).cast("int").alias(block)
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return df.select("*", F.size("vector").alias("size"), mine, every).repartition(tasks, *keys).groupBy(*keys)

    slices = max(1, -(-rows.count() // slice_rows))
    groups = max(1, -(-queries.count() // group_queries))
    keys = ["size", "slice", "group"]
    left = dealt(rows, "slice", slices, "group", groups)
    right = dealt(queries, "group", groups, "slice", slices)

    def run(found: pa.Table, asked: pa.Table) -> pa.Table:
        if found.num_rows and asked.num_rows:
            return search(found, asked)
        return empty

    empty = pa.table({name: pa.array([], kind) for name, kind in _arrow_fields(schema)})
    return left.cogroup(right).applyInArrow(run, schema)


def _arrow_fields(schema: str) -> list[tuple[str, pa.DataType]]:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    return [(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))]
