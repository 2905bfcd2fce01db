"""Model outputs that users read: fitted values, coefficient tables, forecasts, verdicts and comparisons.

Expected values come from a plain, one-series recursion of the likelihood.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from test_kernels import lcg_series
from viewcast.operators import modeling as M
from viewcast.plans import diagnostics, forecasting, pages
from viewcast.plans.common import page_tasks


def recursion(w, mu, phi, theta):
    """One-step errors, log-likelihood and the prediction after the last difference."""
    r, h = (1 + 2 * phi * theta + theta**2) / (1 - phi**2), 0.0
    errors, squares, logs = [], 0.0, 0.0
    for value in w:
        z = value - mu
        v = z - h
        errors.append(v)
        squares += v * v / r
        logs += math.log(r)
        h = phi * z + theta * v / r
        r = 1 + theta**2 - theta**2 / r
    n = len(w)
    return np.array(errors), -n / 2 * (math.log(2 * math.pi * squares / n) + 1) - logs / 2, h


@pytest.fixture(scope="module")
def good(spark):
    return spark.createDataFrame([("good", [float(v) for v in lcg_series()])], "key string, values array<double>")


def test_fitted_values_and_residuals(good):
    rows = M.arima_fitted(good, ["key"]).orderBy("t").collect()
    w = np.diff(np.log(lcg_series()))
    errors, _, _ = recursion(w, rows[0].mu, rows[0].phi, rows[0].theta)
    assert [r.t for r in rows] == list(range(1, 549))
    assert np.allclose([r.resid for r in rows], errors, atol=1e-10)
    assert np.allclose([r.fitted + r.resid for r in rows], w, atol=1e-12)


def test_residual_sum_of_squares(spark, small_dir):
    found = {r.language: r.rss for r in forecasting.arima_rss(spark, small_dir).collect()}
    fitted = forecasting.arima_fitted(spark, small_dir).toPandas()
    assert found and set(found) == set(fitted.language)
    for language, rows in fitted.groupby("language"):
        errors, _, _ = recursion(rows.sort_values("t").w, *rows[["mu", "phi", "theta"]].iloc[0])
        assert found[language] == pytest.approx((errors**2).sum(), rel=1e-9)


def test_coefficient_table(good):
    rows = {r.term: r for r in M.arima_summary(good, ["key"]).collect()}
    at = np.array([rows[t].estimate for t in ("mu", "phi", "theta")])
    assert at == pytest.approx([0.00443, 0.4975, 0.3800], abs=1e-3)
    w = np.diff(np.log(lcg_series()))
    score = lambda p: recursion(w, *p)[1]
    steps = np.diag([1e-4, 1e-3, 1e-3])
    curve = [[(score(at + a + b) - score(at + a - b) - score(at - a + b) + score(at - a - b)) / (4 * a.max() * b.max()) for a in steps] for b in steps]
    expected = np.sqrt(np.diag(np.linalg.inv(-np.array(curve))))
    assert [rows[t].std_err for t in ("mu", "phi", "theta")] == pytest.approx(expected, rel=1e-2)
    row = rows["phi"]
    assert row.loglik == pytest.approx(score(at), abs=1e-6)
    assert (row.aic, row.bic) == pytest.approx((8 - 2 * row.loglik, 4 * math.log(548) - 2 * row.loglik))
    assert row.z == pytest.approx(row.estimate / row.std_err)
    assert (row.ar_root, row.ma_root) == pytest.approx((1 / at[1], -1 / at[2]))


def test_next_day_forecast_returns_to_the_view_scale(spark, small_dir):
    series = {r.language: np.log(r["values"]) for r in forecasting._language_arrays(spark, small_dir).collect()}
    rows = forecasting.exp_transform(spark, small_dir).collect()
    fits = {r.language: r for r in forecasting.arima_fit(spark, small_dir).collect()}
    assert rows
    for r in rows:
        y, fit = series[r.language], fits[r.language]
        expected = y[-1] + fit.mu + recursion(np.diff(y), fit.mu, fit.phi, fit.theta)[2]
        assert r.forecast_log == pytest.approx(expected, abs=1e-8)
        assert r.forecast_views == pytest.approx(math.exp(expected), rel=1e-8)


def test_stationarity_report(good):
    rows = {r.transform: r for r in diagnostics.stationarity_report_frame(good, ["key"]).collect()}
    raw, diff = rows["raw"], rows["log_diff"]
    assert (raw.crit_1pct, raw.crit_5pct, raw.crit_10pct) == pytest.approx((-3.442749, -2.867009, -2.569683), abs=1e-6)
    assert (raw.used_lag, raw.nobs, raw.stationary) == (18, 530, False)
    assert diff.statistic == pytest.approx(-7.956600, abs=1e-6)
    assert (diff.used_lag, diff.nobs, diff.stationary) == (5, 542, True)


def test_overlay_and_comparison(spark):
    days = spark.sql("select 'a' key, id t, date_add(date'2020-01-01', cast(id as int)) day, double(id + 1) actual from range(6)")
    rows = [("a", 4, 4.0, 20.0, "ok"), ("a", 5, None, None, "failed")]
    backtest = spark.createDataFrame(rows, "key string, t int, forecast double, ape double, status string")
    found = M.forecast_overlay(days, backtest, ["key"], test_size=2).orderBy("t").collect()
    assert [(r.actual, r.forecast, r.split) for r in found] == [(n + 1.0, 4.0 if n == 4 else None, "test" if n > 3 else "train") for n in range(6)]
    scores = M.mape(backtest, ["key"]).first()
    assert (scores.mape, scores.n_scored, scores.n_failed) == (20.0, 1, 1)


def test_accuracy_is_the_rest_of_the_mean_error(spark, small_dir):
    errors = forecasting.walk_forward(spark, small_dir).groupBy("language").agg(F.avg("ape")).collect()
    found = {r.language: r for r in forecasting.compare_accuracy(spark, small_dir).collect()}
    assert found and len(errors) == len(found)
    for language, error in errors:
        assert (found[language].mape, found[language].accuracy) == pytest.approx((error, 100 - error))


def test_tasks_grow_with_the_pages(spark):
    wide = spark.range(10_000).select(F.concat(F.lit("p"), "id").alias("page"))
    assert page_tasks(wide, pages_per_task=10) > 900
    assert page_tasks(wide.limit(10)) == 8


def test_pooled_model_beats_the_previous_day(spark, medium_dir):
    rows = pages.pooled_page_forecast(spark, medium_dir).toPandas()
    error = lambda c: np.sqrt(np.mean((np.log1p(rows[c]) - np.log1p(rows.actual)) ** 2))
    assert error("forecast") < 0.9 * error("previous")
    assert rows.forecast.min() >= 0 and len(rows) == 100 * rows.page.nunique()


def test_horizon_forecasts_follow_each_pages_model(spark, small_dir):
    rows = pages.page_horizon_forecast_scored(spark, small_dir).toPandas()
    assert (rows.groupby("page").size() == 59).all()
    page = rows[rows.status == "ok"].sort_values(["page", "day"]).head(59)
    log, row = np.log(page.forecast.to_numpy() + 1), page.iloc[0]
    steps = np.diff(log) - row.mu
    assert np.allclose(steps[1:], row.phi * steps[:-1], atol=1e-9)
    scored = rows.dropna(subset=["ape"])
    assert np.allclose(scored.ape, 100 * (scored.forecast - scored.actual).abs() / scored.actual)
