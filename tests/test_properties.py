"""Invariances: row order and partitioning, rescaling, and one series never
affecting another."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from test_kernels import lcg_series
from viewcast.functions import arima, correlogram, unitroot
from viewcast.operators.series import language_long, page_series


@settings(max_examples=20, deadline=None)
@given(st.floats(min_value=0.01, max_value=1e6))
def test_scaling_leaves_statistics_unchanged(scale):
    x = lcg_series()
    a = unitroot.adf(np.stack([x, scale * x]))
    assert a["statistic"][1] == pytest.approx(a["statistic"][0], rel=1e-7, abs=1e-9)
    w = np.diff(np.log(np.stack([x, scale * x])), axis=1)
    assert correlogram.acf(w)[1] == pytest.approx(correlogram.acf(w)[0], abs=1e-9)
    # Log differences ignore the scale, so forecasts scale and percentage errors do not change.
    fit = arima.fit(w, np.array([500]))
    assert fit["loglik"][1, 0] == pytest.approx(fit["loglik"][0, 0], abs=1e-6)


@settings(max_examples=10, deadline=None)
@given(st.integers(min_value=0, max_value=2**31 - 1))
def test_batch_neighbours_do_not_change_a_fit(seed):
    rng = np.random.default_rng(seed)
    x = lcg_series()
    other = np.exp(np.cumsum(rng.normal(0, 0.05, size=549)))
    w = np.diff(np.log(np.stack([x, other])), axis=1)
    alone = arima.fit(w[:1], np.array([548]))
    together = arima.fit(w, np.array([548]))
    assert together["loglik"][0, 0] == pytest.approx(alone["loglik"][0, 0], abs=1e-12)
    assert together["phi"][0, 0] == pytest.approx(alone["phi"][0, 0], abs=1e-12)


def test_row_order_and_partitioning_do_not_matter(spark, small_dir):
    wide = spark.read.parquet(f"{small_dir}/wide_views.parquet")
    shuffled = wide.repartition(5, F.rand(7)).orderBy(F.rand(3))
    a = sorted(map(tuple, language_long(wide).collect()))
    b = sorted(map(tuple, language_long(shuffled).collect()))
    assert [r[:3] for r in a] == [r[:3] for r in b]
    assert np.allclose([r[3] for r in a], [r[3] for r in b], rtol=1e-12)
    pa = {r.page: r.values for r in page_series(wide).collect()}
    pb = {r.page: r.values for r in page_series(shuffled).collect()}
    assert pa.keys() == pb.keys()
    assert all(np.allclose(pa[k], pb[k], rtol=1e-12) for k in pa)
