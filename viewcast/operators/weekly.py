"""Forecasts and missing days of daily series with a weekly rhythm.

Both operators take series in array form, ``key`` and ``values`` with NULL on unknown days, and model ``ln(views + 1)``.
``SERIES_AT_ONCE`` series are one matrix, so that Python's steps are few and its memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewcast.functions import weekly

#: Series that a task holds in long form at a time: about 2 MB for each column of 18 months.
SERIES_AT_ONCE = 512


def _days_of(series: DataFrame, key: str, names: list[str], rows: Callable[[np.ndarray], tuple[np.ndarray, ...]]) -> DataFrame:
    """Long form of what ``rows(matrix)`` returns: series numbers, days, and one column for each of ``names``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, SERIES_AT_ONCE):
                batch = whole.slice(start, SERIES_AT_ONCE)
                values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                number, day, *columns = rows(values)
                columns = [pa.array(c, pa.float64(), from_pandas=True) for c in columns]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(number)), pa.array(day, pa.int32()), *columns], names=[key, "t", *names])

    return series.select(key, "values").mapInArrow(run, f"`{key}` string, t int, " + ", ".join(f"{n} double" for n in names))


def week_ahead(series: DataFrame, weeks: int, key: str = "page") -> DataFrame:
    """Forecasts of each of the last ``weeks`` weeks, all seven days at once, from the days before the week.

    Returns ``key, t, actual, last_week, forecast``. ``last_week`` is the latest known value on the same weekday before the
    week, 0 if there is none. A series without a known day before the week is forecast as 0.
    """

    def rows(values: np.ndarray) -> tuple[np.ndarray, ...]:
        count, days = values.shape
        first = days - 7 * weeks
        expected = np.expm1(weekly.predictions(np.log1p(values), horizon=7, every=7, first=first)).reshape(count, -1)
        latest = np.zeros((count, days))
        for t in range(7, days):
            before = values[:, t - 7]
            latest[:, t] = np.where(np.isnan(before), latest[:, t - 7], before)
        number, day = np.divmod(np.arange(count * 7 * weeks), 7 * weeks)
        forecast = np.maximum(np.nan_to_num(expected), 0.0)
        return number, first + day, values[:, first:].ravel(), latest[:, first:].ravel(), forecast.ravel()

    return _days_of(series, key, ["actual", "last_week", "forecast"], rows)


def complete(series: DataFrame, key: str = "page") -> DataFrame:
    """Every day from a series' first known one on, with an estimate where the value is unknown.

    Returns ``key, t, views, estimate``; known values, zeros included, are their own estimate. Estimates look at the days on both sides.
    """

    def rows(values: np.ndarray) -> tuple[np.ndarray, ...]:
        found = np.where(np.isnan(values), np.maximum(np.expm1(weekly.completed(np.log1p(values))), 0.0), values)
        number, day = np.nonzero(np.logical_or.accumulate(~np.isnan(values), axis=1))
        return number, day, values[number, day], found[number, day]

    return _days_of(series, key, ["views", "estimate"], rows)
