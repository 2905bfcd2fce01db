"""Level shifts against a search of all cuttings, on short made-up series."""

import math

import numpy as np
import pytest

from viewcast.functions.shifts import best_cuts
from viewcast.operators.shifts import level_shifts


def _cost(values, cuts, penalty):
    return sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts)) + penalty * len(cuts)


def _all_cuttings(size, least, start=0):
    yield []
    for cut in range(start + least, size - least + 1):
        for rest in _all_cuttings(size, least, cut):
            yield [cut, *rest]


@pytest.mark.parametrize("least,penalty", [(1, 0.5), (3, 0.8), (4, 0.05)])
def test_cuts_cost_as_little_as_any(least, penalty):
    draw = np.random.default_rng(least)
    y = np.cumsum(draw.standard_normal((12, 14)) * (draw.random((12, 14)) < 0.2), axis=1) + 0.2 * draw.standard_normal((12, 14))
    sizes = [14, 13, 9, 2 * least, 2 * least - 1, least, 1, 0, 14, 14, 14, 14]
    for row, size in zip(y, sizes):
        row[size:] = np.nan
    for row, size, cuts in zip(y, sizes, best_cuts(y, least, penalty)):
        if size < 2 * least:
            assert not len(cuts)
            continue
        assert min(np.diff([0, *cuts, size])) >= least
        cheapest = min(_cost(row[:size], cutting, penalty) for cutting in _all_cuttings(size, least))
        assert _cost(row[:size], cuts, penalty) == pytest.approx(cheapest, abs=1e-9)


def test_shifts_skip_unknown_days(spark):
    step = [9.0] * 40 + [99.0] * 40
    step[38:44] = [None] * 6
    rows = [("step", step), ("flat", [5.0] * 80), ("none", [None] * 80), ("short", [1.0] * 27 + [None] * 26 + [999.0] * 27)]
    series = spark.createDataFrame(rows, "page string, xs array<double>").withColumnRenamed("xs", "values")
    (found,) = level_shifts(series).collect()
    assert (found.page, found.t) == ("step", 44)
    assert (found.level_before, found.level_after) == (pytest.approx(9.0), pytest.approx(99.0))
    assert math.isfinite(found.level_after) and level_shifts(series.where("false")).count() == 0
