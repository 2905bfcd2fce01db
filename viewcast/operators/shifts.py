"""Level shifts of daily series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewcast.functions.shifts import best_cuts

#: Series whose cuttings are computed together: few enough to stay in the processor's cache.
CHUNK = 32


def level_shifts(series: DataFrame, least_days: int = 28, penalty: float = 10.0, key: str = "page") -> DataFrame:
    """Days on which a series moves lastingly to another level.

    ``series`` has ``key`` and ``values``, arrays of one length with NULL on unknown days, which are skipped. Levels are means of
    ``ln(views + 1)`` over at least ``least_days`` known values, and a shift must lower the sum of squared distances from them by
    ``penalty``. Returns ``key, t, level_before, level_after`` with ``t`` the first known day after the shift; series without one give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.log1p(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
            found = []
            for first in range(0, len(values), CHUNK):
                some = values[first : first + CHUNK]
                days = np.argsort(np.isnan(some), axis=1, kind="stable")
                known = np.take_along_axis(some, days, axis=1)
                for n, cuts in enumerate(best_cuts(known, least_days, penalty)):
                    if len(cuts):
                        levels = [np.expm1(part.mean()) for part in np.split(known[n][~np.isnan(known[n])], cuts)]
                        found += zip([first + n] * len(cuts), days[n, cuts].tolist(), levels, levels[1:])
            if found:
                number, day, before, after = zip(*found)
                columns = [batch.column(0).take(pa.array(number)), pa.array(day, pa.int32()), pa.array(before), pa.array(after)]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "t", "level_before", "level_after"])

    return series.select(key, "values").mapInArrow(run, f"`{key}` string, t int, level_before double, level_after double")
