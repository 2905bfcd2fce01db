"""Pages that move together, against all pairs."""

import numpy as np
import pandas as pd
import pytest

from viewcast.operators.related import encode_steps, orders_needed, related_series, unpacked
from viewcast.plans import pages


def _all_pairs(wide: pd.DataFrame, least: float = 0.6, top: int = 10) -> dict[tuple[str, str], float]:
    known = wide.groupby("page").mean().ffill(axis=1)
    steps = np.log(known + 1).diff(axis=1).iloc[:, 1:].fillna(0.0)
    close = steps[steps.std(axis=1) > 1e-9].T.corr()
    np.fill_diagonal(close.values, -1)
    return {(page, other): r for page, row in close.iterrows() for other, r in row.nlargest(top).items() if r >= least}


@pytest.mark.parametrize("block_rows,recall", [(8192, 1.0), (25, 0.9)])
def test_related_pages_find_what_all_pairs_give(spark, medium_dir, block_rows, recall):
    expected = _all_pairs(pd.read_parquet(f"{medium_dir}/wide_views.parquet"))
    found = {(r.page, r.other_page): r.correlation for r in pages.related_pages(spark, medium_dir, block_rows).collect()}
    assert len(expected) > 10 and len(expected.keys() & found.keys()) >= recall * len(expected)
    assert all(found[pair] == pytest.approx(expected[pair], abs=1e-9) for pair in found)


def test_groups_of_alike_series_are_found_across_blocks(spark):
    """Made-up series: 100 groups of 4 that correlate at about 0.7, 300 copies of one series, and some without any movement."""
    draw = np.random.default_rng(5)
    shared = np.repeat(draw.standard_normal((100, 200)), 4, axis=0)
    logs = np.cumsum(0.84 * shared + 0.54 * draw.standard_normal((400, 200)), axis=1)
    logs = np.concatenate((logs - logs.min(axis=1, keepdims=True), np.tile(np.abs(draw.standard_normal(200)), (300, 1))))
    rows = [(f"{n:03}", v) for n, v in enumerate(np.expm1(logs).tolist())] + [("flat", [3.0] * 200), ("unknown", [None] * 200), (None, [0.0] * 200)]
    series = spark.createDataFrame(rows, "page string, xs array<double>").withColumnRenamed("xs", "values")
    blocks = 12
    found = related_series(encode_steps(series, orders_needed(blocks, 0.6)), blocks, 0.6, 10).toPandas()
    copies = found[found.page >= "400"]
    assert (copies.groupby("page").size() == 10).all() and copies.page.nunique() == 300 and np.allclose(copies.correlation, 1)
    close = np.corrcoef(np.diff(logs[:400], axis=1))
    pairs = {(f"{a:03}", f"{b:03}") for a, b in zip(*np.nonzero(close >= 0.6)) if a != b}
    hits = pairs & set(zip(found.page, found.other))
    assert len(pairs) > 1000 and len(hits) >= 0.9 * len(pairs)
    assert related_series(encode_steps(series.where("false"), 1), 1, 0.6, 10).count() == 0


def test_series_travel_in_little_space(spark):
    """Daily counts made up here take less than half of what their steps would, and come back as they were."""
    counts = np.random.default_rng(6).poisson(300, (50, 400)).astype(float)
    counts[0, :9] = np.nan
    counts[1] /= 3
    rows = [(f"{n:02}", [None if np.isnan(x) else x for x in v]) for n, v in enumerate(counts.tolist())]
    encoded = encode_steps(spark.createDataFrame(rows, "page string, xs array<double>").withColumnRenamed("xs", "values"), 1).orderBy("page").collect()
    assert sum(len(r.views) for r in encoded) < 0.5 * 8 * counts.size
    assert all(np.array_equal(unpacked(r.views, r.days), v, equal_nan=True) for r, v in zip(encoded, counts, strict=True))
