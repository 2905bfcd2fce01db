"""Per-series statistics run as vectorised NumPy inside Spark tasks.

Input is the array form of a series ``(keys..., values array<double>)``. Each
operator optionally hash-partitions the series by key (``partitions``) so the
numerical work spreads over the cluster, then runs a ``mapInPandas`` kernel that
processes each Arrow batch as one matrix (in chunks of ``chunk`` series). Nothing
is collected to the driver; a bad series yields a status, never a failed job.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewcast.functions import arima, correlogram, unitroot

DEFAULT_CHUNK = 64
# Each step of a fit scans about a hundred lanes per series; these chunks keep the lane arrays in cache.
FIT_CHUNK = 48
Z_95 = 1.959964


def _prepare(series: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    """Spreads the series over ``partitions`` tasks for the numerical stage.

    The series usually come out of an aggregation already hash-partitioned by key;
    adaptive execution would then merge those small partitions into one task and
    run every fit serially. Repartitioning on a hash of the key, with an explicit
    count, is a separate exchange that adaptive execution keeps as asked.
    """
    src = series.select(*keys, "values")
    if partitions:
        src = src.repartition(int(partitions), F.xxhash64(*keys))
    return src


def _run(series, keys, partitions, fields, kernel, chunk=DEFAULT_CHUNK):
    """Apply ``kernel(keys_pdf, matrix) -> pandas DataFrame`` to chunks of series."""
    key_fields = [series.schema[k] for k in keys]
    schema = T.StructType(key_fields + fields)
    src = _prepare(series, keys, partitions)
    cols = [f.name for f in schema.fields]

    def run(batches):
        for pdf in batches:
            arrays = [np.asarray(v, dtype=np.float64) for v in pdf["values"]]
            lengths = np.array([a.shape[0] for a in arrays])
            # Series of one length form a matrix; other lengths are run apart.
            for n in np.unique(lengths):
                rows = np.flatnonzero(lengths == n)
                for start in range(0, len(rows), chunk):
                    sel = rows[start : start + chunk]
                    mat = np.stack([arrays[i] for i in sel]) if n else np.zeros((len(sel), 0))
                    out = kernel(pdf[keys].iloc[sel].reset_index(drop=True), mat)
                    if len(out):
                        yield out[cols]

    return src.mapInPandas(run, schema)


def _nullable(arr, mask):
    """Float array with NaN where ``mask`` is false, as an object column of Nones."""
    a = np.asarray(arr, dtype=np.float64)
    return pd.Series([float(v) if m and np.isfinite(v) else None for v, m in zip(a, mask)], dtype=object)


def _int_or_none(arr, mask):
    return pd.Series([int(v) if m else None for v, m in zip(arr, mask)], dtype=object)


# ---------------------------------------------------------------- unit-root tests

ADF_FIELDS = [
    T.StructField("statistic", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("used_lag", T.IntegerType()),
    T.StructField("nobs", T.IntegerType()),
    T.StructField("status", T.StringType()),
]


def _transformed(mat, transform, offset):
    """Series to test: the raw values or the log difference; plus a validity mask."""
    if transform == "raw":
        return mat, np.all(np.isfinite(mat), axis=1)
    shifted = mat + offset
    valid = np.all(shifted > 0, axis=1) & np.all(np.isfinite(shifted), axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        lg = np.log(np.where(shifted > 0, shifted, 1.0))
    return np.diff(lg, axis=1), valid


def adf_test(
    series: DataFrame,
    keys: list[str],
    transforms: tuple[str, ...] = ("raw",),
    log_offset: float = 0.0,
    maxlag: int | None = None,
    fixed_lag: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Augmented Dickey-Fuller test of every series.

    ``transforms`` picks ``raw`` and/or ``log_diff`` (first difference of
    ``ln(x + log_offset)``); with more than one, a ``transform`` column is added.
    Constant, non-positive (for logs) or singular series get status
    ``invalid_input`` and NULL numbers.
    """
    multi = len(transforms) > 1
    fields = ([T.StructField("transform", T.StringType())] if multi else []) + ADF_FIELDS

    def kernel(kpdf, mat):
        outs = []
        for tr in transforms:
            x, valid = _transformed(mat, tr, log_offset)
            res = unitroot.adf(np.where(np.isfinite(x), x, 0.0), maxlag=maxlag, fixed_lag=fixed_lag)
            ok = res["ok"] & valid
            out = kpdf.copy()
            if multi:
                out["transform"] = tr
            out["statistic"] = _nullable(res["statistic"], ok)
            out["p_value"] = _nullable(res["p_value"], ok)
            out["used_lag"] = _int_or_none(res["used_lag"], ok)
            out["nobs"] = _int_or_none(res["nobs"], ok)
            out["status"] = np.where(ok, "ok", "invalid_input")
            outs.append(out)
        return pd.concat(outs, ignore_index=True)

    return _run(series, keys, partitions, fields, kernel)


def _crit(coefs, nobs):
    b0, b1, b2, b3 = coefs
    n = F.col(nobs).cast("double")
    return F.lit(b0) + F.lit(b1) / n + F.lit(b2) / (n * n) + F.lit(b3) / (n * n * n)


def critical_values(adf: DataFrame, nobs: str = "nobs") -> DataFrame:
    """Adds MacKinnon (2010) 1%, 5% and 10% critical values for each row's ``nobs``."""
    return adf.select(
        "*",
        _crit(unitroot.CRIT_1PCT, nobs).alias("crit_1pct"),
        _crit(unitroot.CRIT_5PCT, nobs).alias("crit_5pct"),
        _crit(unitroot.CRIT_10PCT, nobs).alias("crit_10pct"),
    )


def verdict(adf_with_crit: DataFrame, level: str = "crit_1pct") -> DataFrame:
    """Adds ``stationary`` (statistic at or below the critical value) and ``p_below_05``."""
    ok = F.col("status") == "ok"
    return adf_with_crit.select(
        "*",
        F.when(ok, F.col("statistic") <= F.col(level)).alias("stationary"),
        F.when(ok, F.col("p_value") < 0.05).alias("p_below_05"),
    )


# ---------------------------------------------------------------- correlogram

CORR_FIELDS = [
    T.StructField("lag", T.IntegerType()),
    T.StructField("acf", T.DoubleType()),
    T.StructField("pacf", T.DoubleType()),
]


def correlogram_of(
    series: DataFrame,
    keys: list[str],
    nlags: int = 30,
    log_offset: float = 0.0,
    partitions: int | None = None,
) -> DataFrame:
    """ACF and PACF at lags ``0..nlags`` of each series' log difference.

    Series with a non-positive value (after ``log_offset``) or a constant log
    difference give no rows.
    """

    def kernel(kpdf, mat):
        w, valid = _transformed(mat, "log_diff", log_offset)
        w = np.where(np.isfinite(w), w, 0.0)
        varying = np.ptp(w, axis=1) > 0
        keep = valid & varying
        if not keep.any():
            return pd.DataFrame()
        w = w[keep]
        a = correlogram.acf(w, nlags)
        p = correlogram.pacf(w, nlags)
        base = kpdf[keep].reset_index(drop=True)
        rows = base.loc[base.index.repeat(nlags + 1)].reset_index(drop=True)
        rows["lag"] = np.tile(np.arange(nlags + 1, dtype=np.int32), len(base))
        rows["acf"] = a.ravel()
        rows["pacf"] = p.ravel()
        return rows

    return _run(series, keys, partitions, CORR_FIELDS, kernel)


# ---------------------------------------------------------------- ARIMA(1,1,1)

MODEL_FIELDS = [
    T.StructField("mu", T.DoubleType()),
    T.StructField("phi", T.DoubleType()),
    T.StructField("theta", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("nobs", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("y_last", T.DoubleType()),
    T.StructField("forecast_log", T.DoubleType()),
]


def _log_diffs(mat, log_offset):
    """``y = ln(x + offset)``, ``w = diff(y)`` and the mask of usable series."""
    shifted = mat + log_offset
    positive = np.all(shifted > 0, axis=1) & np.all(np.isfinite(shifted), axis=1)
    y = np.log(np.where(shifted > 0, shifted, 1.0))
    w = np.diff(y, axis=1)
    varying = np.ptp(w, axis=1) > 0
    return y, w, positive & varying


def _status(phi, theta, ok):
    edge = (np.abs(phi) >= arima.BOUND - 1e-9) | (np.abs(theta) >= arima.BOUND - 1e-9)
    return np.where(~ok, "invalid_input", np.where(edge, "boundary", "ok"))


def arima_fit(
    series: DataFrame,
    keys: list[str],
    log_offset: float = 0.0,
    partitions: int | None = None,
    chunk: int = FIT_CHUNK,
) -> DataFrame:
    """Maximum-likelihood ARIMA(1,1,1) with drift on ``ln(x + log_offset)``.

    One row per series: ``mu, phi, theta, sigma2, loglik, nobs, status`` and the
    next-day log forecast ``forecast_log = y_last + mu + h_next``.
    """

    def kernel(kpdf, mat):
        y, w, ok = _log_diffs(mat, log_offset)
        n_series, m = w.shape
        res = {k: np.full(n_series, np.nan) for k in ("mu", "phi", "theta", "sigma2", "loglik", "h_next")}
        if ok.any():
            fit = arima.fit(w[ok], np.array([m]))
            for k in res:
                res[k][ok] = fit[k][:, 0]
        ok = ok & np.isfinite(res["loglik"])
        out = kpdf.copy()
        for k in ("mu", "phi", "theta", "sigma2", "loglik"):
            out[k] = _nullable(res[k], ok)
        out["nobs"] = _int_or_none(np.full(n_series, m), ok)
        out["status"] = _status(res["phi"], res["theta"], ok)
        out["y_last"] = _nullable(y[:, -1], ok)
        out["forecast_log"] = _nullable(y[:, -1] + res["mu"] + res["h_next"], ok)
        return out

    return _run(series, keys, partitions, MODEL_FIELDS, kernel, chunk)


FIXED_FIELDS = [
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("rss", T.DoubleType()),
    T.StructField("forecast_log", T.DoubleType()),
    T.StructField("status", T.StringType()),
]


def arima_evaluate(
    series: DataFrame,
    keys: list[str],
    params: tuple[float, float, float],
    log_offset: float = 0.0,
    partitions: int | None = None,
) -> DataFrame:
    """Likelihood, variance, RSS and next-day log forecast at given ``(mu, phi, theta)``.

    Series with a non-positive value get ``invalid_input`` and NULL numbers.
    """
    mu, phi, theta = params

    def kernel(kpdf, mat):
        shifted = mat + log_offset
        ok = np.all(shifted > 0, axis=1) & np.all(np.isfinite(shifted), axis=1)
        y = np.log(np.where(shifted > 0, shifted, 1.0))
        w = np.diff(y, axis=1)
        ev = arima.evaluate(w, mu, phi, theta)
        out = kpdf.copy()
        out["sigma2"] = _nullable(ev["sigma2"], ok)
        out["loglik"] = _nullable(ev["loglik"], ok)
        out["rss"] = _nullable(ev["rss"], ok)
        out["forecast_log"] = _nullable(y[:, -1] + mu + ev["h_next"], ok)
        out["status"] = np.where(ok, "ok", "invalid_input")
        return out

    return _run(series, keys, partitions, FIXED_FIELDS, kernel)


FITTED_FIELDS = [
    T.StructField("t", T.IntegerType()),
    T.StructField("mu", T.DoubleType()),
    T.StructField("phi", T.DoubleType()),
    T.StructField("theta", T.DoubleType()),
    T.StructField("w", T.DoubleType()),
    T.StructField("fitted", T.DoubleType()),
    T.StructField("resid", T.DoubleType()),
]


def arima_fitted(
    series: DataFrame,
    keys: list[str],
    log_offset: float = 0.0,
    partitions: int | None = None,
) -> DataFrame:
    """Fits each series, then returns its in-sample one-step predictions of the
    differences: one row per series and ``t = 1..m`` with ``w``, ``fitted = mu + h_t``
    and ``resid = v_t``. Unusable series give no rows."""

    def kernel(kpdf, mat):
        y, w, ok = _log_diffs(mat, log_offset)
        if not ok.any():
            return pd.DataFrame()
        w = w[ok]
        fit = arima.fit(w, np.array([w.shape[1]]))
        mu, phi, theta = fit["mu"][:, 0], fit["phi"][:, 0], fit["theta"][:, 0]
        ev = arima.evaluate(w, mu, phi, theta)
        base = kpdf[ok].reset_index(drop=True)
        m = w.shape[1]
        rows = base.loc[base.index.repeat(m)].reset_index(drop=True)
        rows["t"] = np.tile(np.arange(1, m + 1, dtype=np.int32), len(base))
        rows["mu"] = np.repeat(mu, m)
        rows["phi"] = np.repeat(phi, m)
        rows["theta"] = np.repeat(theta, m)
        rows["w"] = w.ravel()
        rows["fitted"] = ev["fitted"].ravel()
        rows["resid"] = ev["resid"].ravel()
        return rows

    return _run(series, keys, partitions, FITTED_FIELDS, kernel, FIT_CHUNK)


SUMMARY_FIELDS = [
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_err", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("ci_low", T.DoubleType()),
    T.StructField("ci_high", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("bic", T.DoubleType()),
    T.StructField("hqic", T.DoubleType()),
    T.StructField("ar_root", T.DoubleType()),
    T.StructField("ma_root", T.DoubleType()),
]


def _hessians(w, params, rel_step=1e-4):
    """Central-difference Hessians of the log-likelihood; all points of all series are evaluated in one pass."""
    n_series = w.shape[0]
    steps = np.maximum(np.abs(params), 1e-2) * rel_step
    pairs = [(i, j) for i in range(3) for j in range(i + 1, 3)]
    moves = [np.zeros(3), *np.eye(3), *-np.eye(3)]
    moves += [a * np.eye(3)[i] + b * np.eye(3)[j] for i, j in pairs for a, b in ((1, 1), (1, -1), (-1, 1), (-1, -1))]
    p = (params + np.array(moves)[:, None] * steps).reshape(-1, 3)
    phi, theta = np.clip(p[:, 1:], -0.9999999, 0.9999999).T
    found = arima.evaluate(np.tile(w, (len(moves), 1)), p[:, 0], phi, theta)["loglik"]
    ll = np.where((np.abs(p[:, 1]) < 1) & (np.abs(p[:, 2]) < 1), found, np.nan).reshape(-1, n_series)
    hess = np.zeros((n_series, 3, 3))
    for i in range(3):
        hess[:, i, i] = (ll[1 + i] - 2 * ll[0] + ll[4 + i]) / steps[:, i] ** 2
    for n, (i, j) in enumerate(pairs):
        both, first, second, none = ll[7 + 4 * n : 11 + 4 * n]
        hess[:, i, j] = hess[:, j, i] = (both - first - second + none) / (4 * steps[:, i] * steps[:, j])
    return hess


def arima_summary(
    series: DataFrame,
    keys: list[str],
    log_offset: float = 0.0,
    partitions: int | None = None,
) -> DataFrame:
    """Per series and term: estimate, standard error from the inverse negative
    Hessian, z, two-sided p-value and 95% interval; per model: likelihood, AIC, BIC,
    HQIC and the AR and MA roots. Standard errors are NULL when the Hessian is not
    negative definite."""

    def kernel(kpdf, mat):
        y, w, ok = _log_diffs(mat, log_offset)
        if not ok.any():
            return pd.DataFrame()
        w = w[ok]
        m = w.shape[1]
        fit = arima.fit(w, np.array([m]))
        params = np.stack([fit["mu"][:, 0], fit["phi"][:, 0], fit["theta"][:, 0]], axis=1)
        hess = _hessians(w, params)
        neg = -hess
        se = np.full_like(params, np.nan)
        for i in range(len(params)):
            h = neg[i]
            if np.all(np.isfinite(h)):
                try:
                    np.linalg.cholesky(h)
                    cov = np.linalg.inv(h)
                    se[i] = np.sqrt(np.diag(cov))
                except np.linalg.LinAlgError:
                    pass
        ll = fit["loglik"][:, 0]
        base = kpdf[ok].reset_index(drop=True)
        rows = base.loc[base.index.repeat(3)].reset_index(drop=True)
        est = params.ravel()
        sev = se.ravel()
        has = np.isfinite(sev)
        with np.errstate(divide="ignore", invalid="ignore"):
            z = est / sev
            ar_root = 1.0 / params[:, 1]
            ma_root = -1.0 / params[:, 2]
        p = np.array([math.erfc(abs(v) / math.sqrt(2.0)) if np.isfinite(v) else np.nan for v in z])
        rows["term"] = np.tile(["mu", "phi", "theta"], len(base))
        rows["estimate"] = est
        rows["std_err"] = _nullable(sev, has)
        rows["z"] = _nullable(z, has)
        rows["p_value"] = _nullable(p, has)
        rows["ci_low"] = _nullable(est - Z_95 * sev, has)
        rows["ci_high"] = _nullable(est + Z_95 * sev, has)
        rows["loglik"] = np.repeat(ll, 3)
        rows["aic"] = np.repeat(-2 * ll + 8, 3)
        rows["bic"] = np.repeat(-2 * ll + 4 * math.log(m), 3)
        rows["hqic"] = np.repeat(-2 * ll + 8 * math.log(math.log(m)), 3)
        rows["ar_root"] = _nullable(np.repeat(ar_root, 3), np.ones(len(rows), bool))
        rows["ma_root"] = _nullable(np.repeat(ma_root, 3), np.ones(len(rows), bool))
        return rows

    return _run(series, keys, partitions, SUMMARY_FIELDS, kernel, FIT_CHUNK)


BACKTEST_FIELDS = [
    T.StructField("t", T.IntegerType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("forecast", T.DoubleType()),
    T.StructField("ape", T.DoubleType()),
    T.StructField("status", T.StringType()),
]


def _backtest_block(mat, test_size, log_offset, params, require_positive):
    """Walk-forward forecasts of a block of equal-length series.

    Returns ``(keep, origins, actual, forecast, ok, ape)`` with ``(series, origin)``
    arrays for the kept series, or None when no series is kept.
    """
    n = mat.shape[1]
    shifted = mat + log_offset
    positive = np.all(shifted > 0, axis=1) & np.all(np.isfinite(shifted), axis=1)
    keep = positive if require_positive else np.all(np.isfinite(shifted), axis=1)
    if not keep.any():
        return None
    mat = mat[keep]
    shifted = shifted[keep]
    with np.errstate(divide="ignore", invalid="ignore"):
        y = np.log(np.where(shifted > 0, shifted, np.nan))
    w = np.diff(y, axis=1)
    first = max(n - test_size, 1)
    origins = np.arange(first, n)
    prefixes = origins - 1
    usable = np.isfinite(w)
    w_clean = np.where(usable, w, 0.0)
    # An origin is fittable when its history has at least two differences, all
    # finite, and is not constant.
    run_max = np.maximum.accumulate(w_clean, axis=1)
    run_min = np.minimum.accumulate(w_clean, axis=1)
    bad_run = np.cumsum(~usable, axis=1)
    fittable = np.zeros((w.shape[0], len(prefixes)), dtype=bool)
    for j, p in enumerate(prefixes):
        if p >= 2:
            fittable[:, j] = (bad_run[:, p - 1] == 0) & (run_max[:, p - 1] > run_min[:, p - 1])
    if params is None:
        fit = arima.fit(w_clean, np.maximum(prefixes, 1))
        pred = fit["mu"] + fit["h_next"]
        ok = fittable & np.isfinite(fit["loglik"]) & np.isfinite(pred)
    else:
        pred = arima.fixed_origins(w_clean, *params, np.maximum(prefixes, 1))
        ok = fittable & np.isfinite(pred)
    with np.errstate(invalid="ignore"):
        forecast = np.exp(y[:, origins - 1] + pred) - log_offset
    actual = mat[:, origins]
    ok = ok & np.isfinite(forecast)
    with np.errstate(divide="ignore", invalid="ignore"):
        ape = 100.0 * np.abs(forecast - actual) / actual
    return keep, origins, actual, forecast, ok, ape


def walk_forward(
    series: DataFrame,
    keys: list[str],
    test_size: int = 100,
    log_offset: float = 0.0,
    params: tuple[float, float, float] | None = None,
    require_positive: bool = True,
    partitions: int | None = None,
    chunk: int = 12,
) -> DataFrame:
    """One-step-ahead walk-forward backtest over the last ``test_size`` days.

    For each test day ``s`` the model is fitted on ``y_0..y_(s-1)`` only (or, with
    ``params``, evaluated at fixed parameters) and forecasts
    ``exp(y_(s-1) + mu + h_s) - log_offset``. All origins of a series share one
    scan per candidate, so refitting at every origin costs about one fit per
    search step. With ``require_positive`` a series with a non-positive value gives
    no rows; otherwise an origin whose history is constant gets status ``failed``.
    """

    def kernel(kpdf, mat):
        res = _backtest_block(mat, test_size, log_offset, params, require_positive)
        if res is None:
            return pd.DataFrame()
        keep, origins, actual, forecast, ok, ape = res
        base = kpdf[keep].reset_index(drop=True)
        k = len(origins)
        rows = base.loc[base.index.repeat(k)].reset_index(drop=True)
        rows["t"] = np.tile(origins.astype(np.int32), len(base))
        rows["actual"] = actual.ravel()
        okr = ok.ravel()
        rows["forecast"] = _nullable(forecast.ravel(), okr)
        rows["ape"] = _nullable(ape.ravel(), okr & (actual.ravel() != 0))
        rows["status"] = np.where(okr, "ok", "failed")
        return rows

    return _run(series, keys, partitions, BACKTEST_FIELDS, kernel, chunk)


SCORE_FIELDS = [
    T.StructField("n_scored", T.LongType()),
    T.StructField("n_failed", T.LongType()),
    T.StructField("mape", T.DoubleType()),
]


def walk_forward_scores(
    series: DataFrame,
    keys: list[str],
    test_size: int = 100,
    log_offset: float = 0.0,
    params: tuple[float, float, float] | None = None,
    require_positive: bool = True,
    partitions: int | None = None,
    chunk: int = 12,
) -> DataFrame:
    """The backtest of ``walk_forward`` scored inside the task: one row per series
    with ``n_scored`` (non-NULL errors), ``n_failed`` (NULL forecasts) and ``mape``.

    Scoring where the forecasts are made emits one row per series instead of one
    per series and test day, so no shuffle is needed to score millions of series.
    """

    def kernel(kpdf, mat):
        res = _backtest_block(mat, test_size, log_offset, params, require_positive)
        if res is None:
            return pd.DataFrame()
        keep, _, actual, _, ok, ape = res
        scored = ok & (actual != 0) & np.isfinite(ape)
        n_scored = scored.sum(axis=1)
        total = np.where(scored, ape, 0.0).sum(axis=1)
        out = kpdf[keep].reset_index(drop=True)
        out["n_scored"] = n_scored.astype(np.int64)
        out["n_failed"] = (~ok).sum(axis=1).astype(np.int64)
        out["mape"] = _nullable(total / np.maximum(n_scored, 1), n_scored > 0)
        return out

    return _run(series, keys, partitions, SCORE_FIELDS, kernel, chunk)


def mape(backtest: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of non-NULL ``ape`` per series with ``n_scored`` and ``n_failed``."""
    return backtest.groupBy(*keys).agg(
        F.avg("ape").alias("mape"),
        F.count("ape").alias("n_scored"),
        F.count_if((F.col("status") == "failed") | F.col("forecast").isNull()).alias("n_failed"),
    )


def forecast_overlay(series: DataFrame, backtest: DataFrame, keys: list[str], test_size: int = 100, test_only: bool = False) -> DataFrame:
    """Aligns backtest forecasts with the actual series by ``t``.

    ``series`` is long form ``(keys..., day, t, actual)``; ``backtest`` has
    ``(keys..., t, forecast)``. Every day of every backtested series is kept (or
    only the test days with ``test_only``), with ``split`` marking the last
    ``test_size`` days of each series.
    """
    fc = backtest.select(*keys, "t", "forecast")
    scored = fc.select(*keys).distinct()
    last = F.max("t").over(Window.partitionBy(*keys))
    base = series.join(scored, keys, "left_semi")
    joined = base.join(fc, keys + ["t"], "inner" if test_only else "left")
    return joined.select(
        *keys,
        "day",
        "t",
        "actual",
        "forecast",
        F.when(F.col("t") > last - test_size, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )
