"""Per-series operators inside Spark: statuses, isolation and order independence."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from test_kernels import lcg_series
from viewcast.operators import modeling as M


@pytest.fixture(scope="module")
def series(spark):
    good = lcg_series()
    rows = [
        ("good", [float(v) for v in good]),
        ("constant", [5.0] * 549),
        ("has_zero", [float(v) for v in np.where(np.arange(549) == 300, 0.0, good)]),
        ("short", [float(v) for v in good[:50]]),
    ]
    return spark.createDataFrame(rows, "key string, values array<double>")


def test_fit_status_and_isolation(spark, series):
    alone = M.arima_fit(series.filter(F.col("key") == "good"), ["key"]).collect()[0]
    mixed = {r.key: r for r in M.arima_fit(series.filter(F.length("key") > 0), ["key"]).collect()}
    assert mixed["good"].loglik == pytest.approx(alone.loglik, abs=1e-9)
    assert mixed["good"].loglik == pytest.approx(788.6709, abs=1e-3)
    assert mixed["constant"].status == "invalid_input" and mixed["constant"].mu is None
    assert mixed["has_zero"].status == "invalid_input"


def test_fixed_evaluation(spark, series):
    ev = {r.key: r for r in M.arima_evaluate(series, ["key"], (0.001, 0.5, 0.3)).collect()}
    assert ev["good"].loglik == pytest.approx(786.817667, abs=1e-6)
    assert math.exp(ev["good"].forecast_log) == pytest.approx(12522.399205, abs=1e-4)
    assert ev["has_zero"].status == "invalid_input" and ev["has_zero"].loglik is None


def test_walk_forward_rows(spark, series):
    bt = M.walk_forward(series.filter(F.col("key").isin("good", "has_zero")), ["key"], 100, params=(0.001, 0.5, 0.3))
    rows = bt.orderBy("t").collect()
    assert {r.key for r in rows} == {"good"}
    assert len(rows) == 100 and rows[0].t == 449
    assert rows[0].ape == pytest.approx(6.820580, abs=1e-6)
    m = M.mape(bt, ["key"]).collect()[0]
    assert m.mape == pytest.approx(5.064934, abs=1e-6) and m.n_scored == 100 and m.n_failed == 0


def test_walk_forward_degenerate_history_fails_softly(spark, series):
    bt = M.walk_forward(series.filter(F.col("key") == "constant"), ["key"], 100, log_offset=1.0, require_positive=False)
    statuses = {r.status for r in bt.collect()}
    assert statuses == {"failed"}


def test_adf_and_correlogram_in_spark(spark, series):
    adf = {r.key: r for r in M.adf_test(series, ["key"]).collect()}
    assert adf["good"].statistic == pytest.approx(1.532922, abs=1e-6)
    assert adf["constant"].status == "invalid_input" and adf["constant"].statistic is None
    corr = M.correlogram_of(series, ["key"], nlags=30).filter(F.col("key") == "good").orderBy("lag").collect()
    assert [corr[k].acf for k in (1, 2, 3, 30)] == pytest.approx([0.687011, 0.358251, 0.211714, -0.019139], abs=1e-6)
    keys = {r.key for r in M.correlogram_of(series, ["key"]).select("key").distinct().collect()}
    assert "constant" not in keys and "has_zero" not in keys


def test_partitioning_does_not_change_results(spark, series):
    a = {r.key: r.statistic for r in M.adf_test(series, ["key"]).collect()}
    b = {r.key: r.statistic for r in M.adf_test(series, ["key"], partitions=3).collect()}
    assert a == b


def test_in_task_scores_equal_scored_rows(spark, series):
    sub = series.filter(F.col("key").isin("good", "constant"))
    rows = M.mape(M.walk_forward(sub, ["key"], 100, log_offset=1.0, require_positive=False), ["key"])
    direct = M.walk_forward_scores(sub, ["key"], 100, log_offset=1.0, require_positive=False)
    a = {r.key: (r.n_scored, r.n_failed, r.mape) for r in rows.collect()}
    b = {r.key: (r.n_scored, r.n_failed, r.mape) for r in direct.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][:2] == b[k][:2]
        assert (a[k][2] is None and b[k][2] is None) or a[k][2] == pytest.approx(b[k][2], abs=1e-9)
