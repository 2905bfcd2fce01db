"""Augmented Dickey-Fuller unit-root test over many series at once (NumPy).

Regression (constant only)::

    dx_t = a + b x_(t-1) + c_1 dx_(t-1) + ... + c_k dx_(t-k) + e_t

The statistic is the t-ratio of ``b``. The lag ``k`` is chosen by AIC over
``k = 0..maxlag`` on a common sample, ties going to the smaller lag, and the
chosen lag is refitted on every usable row (Said and Dickey, 1984; maximum lag rule
of Schwert, 1989).

p-values use MacKinnon's (1994) constant-only response surface; critical values use
MacKinnon's (2010) finite-sample polynomials in ``1 / nobs``.
"""

from __future__ import annotations

import math

import numpy as np

# MacKinnon (1994), constant-only regression: bounds and polynomial coefficients
# of the p-value approximation Phi(poly(tau)).
TAU_MIN = -18.83
TAU_MAX = 2.74
TAU_STAR = -1.61
SMALL_P = (2.1659, 1.4412, 0.038269)
LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)

# MacKinnon (2010), constant-only critical values: b0 + b1/n + b2/n^2 + b3/n^3
# at the 1%, 5% and 10% levels.
CRIT_1PCT = (-3.43035, -6.5393, -16.786, -79.433)
CRIT_5PCT = (-2.86154, -2.8903, -4.234, -40.040)
CRIT_10PCT = (-2.56677, -1.5384, -2.809, 0.0)


def normal_cdf(z):
    """Standard normal distribution function, elementwise."""
    z = np.asarray(z, dtype=np.float64)
    flat = [0.5 * math.erfc(-v / math.sqrt(2.0)) if np.isfinite(v) else np.nan for v in z.ravel()]
    return np.array(flat, dtype=np.float64).reshape(z.shape)


def mackinnon_p(tau):
    """Approximate p-value of the constant-only Dickey-Fuller statistic."""
    tau = np.asarray(tau, dtype=np.float64)
    small = SMALL_P[0] + SMALL_P[1] * tau + SMALL_P[2] * tau**2
    large = LARGE_P[0] + LARGE_P[1] * tau + LARGE_P[2] * tau**2 + LARGE_P[3] * tau**3
    p = normal_cdf(np.where(tau <= TAU_STAR, small, large))
    p = np.where(tau < TAU_MIN, 0.0, p)
    p = np.where(tau > TAU_MAX, 1.0, p)
    return np.where(np.isfinite(tau), p, np.nan)


def critical_value(coefs, nobs):
    b0, b1, b2, b3 = coefs
    n = np.asarray(nobs, dtype=np.float64)
    return b0 + b1 / n + b2 / n**2 + b3 / n**3


def default_maxlag(n):
    return int(min(math.ceil(12.0 * (n / 100.0) ** 0.25), n // 2 - 2))


def _design(x, dx, k, start, n):
    """Regressors for lag ``k`` over difference rows ``start..n-2``.

    Row ``j`` explains ``dx[j]`` by ``1, x[j], dx[j-1], ..., dx[j-k]``.
    """
    rows = n - 1 - start
    batch = x.shape[0]
    cols = [np.ones((batch, rows)), x[:, start : n - 1]]
    for i in range(1, k + 1):
        cols.append(dx[:, start - i : n - 1 - i])
    return np.stack(cols, axis=2), dx[:, start:]


def _ols(a, y):
    """Batched least squares: returns RSS, coefficients, the level t-ratio and a rank flag."""
    q, r = np.linalg.qr(a)
    diag = np.abs(np.diagonal(r, axis1=1, axis2=2))
    scale = np.maximum(diag.max(axis=1), 1e-300)
    full_rank = diag.min(axis=1) > 1e-10 * scale
    r_safe = r + np.where(full_rank, 0.0, 1.0)[:, None, None] * np.eye(r.shape[1])[None]
    qty = np.einsum("bnp,bn->bp", q, y)
    beta = np.linalg.solve(r_safe, qty[..., None])[..., 0]
    resid = y - np.einsum("bnp,bp->bn", a, beta)
    rss = np.einsum("bn,bn->b", resid, resid)
    rinv = np.linalg.inv(r_safe)
    var_level = np.einsum("bj,bj->b", rinv[:, 1, :], rinv[:, 1, :])
    return rss, beta, var_level, full_rank


def adf(x, maxlag=None, fixed_lag=None):
    """ADF test for each row of ``x`` (shape ``(B, n)``, no missing values).

    With ``fixed_lag`` the lag is not searched. Returns a dict of ``(B,)`` arrays:
    ``statistic, p_value, used_lag, nobs, ok``. Rows that are constant, too short or
    give a singular regression have ``ok = False`` and NaN numbers.
    """
    x = np.asarray(x, dtype=np.float64)
    batch, n = x.shape
    # The t-ratio does not change when a series is rescaled; rescaling keeps the
    # level column comparable with the differences.
    spread = np.ptp(x, axis=1)
    constant = ~(spread > 0)
    xs = x / np.where(constant, 1.0, spread)[:, None]
    dx = np.diff(xs, axis=1)
    if fixed_lag is not None:
        lags = np.full(batch, int(fixed_lag))
    else:
        mlag = default_maxlag(n) if maxlag is None else int(maxlag)
        nobs_common = n - 1 - mlag
        best_ic = np.full(batch, np.inf)
        lags = np.zeros(batch, dtype=np.int64)
        for k in range(mlag + 1):
            a, y = _design(xs, dx, k, mlag, n)
            rss, _, _, rank_ok = _ols(a, y)
            with np.errstate(divide="ignore", invalid="ignore"):
                ic = nobs_common * np.log(rss / nobs_common) + 2.0 * (k + 2)
            ic = np.where(rank_ok & np.isfinite(ic), ic, np.inf)
            better = ic < best_ic
            best_ic = np.where(better, ic, best_ic)
            lags = np.where(better, k, lags)
    stat = np.full(batch, np.nan)
    ok = ~constant
    for k in np.unique(lags):
        sel = lags == k
        a, y = _design(xs[sel], dx[sel], int(k), int(k), n)
        rss, beta, var_level, rank_ok = _ols(a, y)
        nobs = n - 1 - int(k)
        dof = nobs - (int(k) + 2)
        with np.errstate(divide="ignore", invalid="ignore"):
            se = np.sqrt(rss / dof * var_level)
            t = beta[:, 1] / se
        good = rank_ok & np.isfinite(t) & (rss > 0)
        stat[sel] = np.where(good, t, np.nan)
        ok[sel] &= good
    stat = np.where(ok, stat, np.nan)
    return {
        "statistic": stat,
        "p_value": mackinnon_p(stat),
        "used_lag": lags,
        "nobs": n - 1 - lags,
        "ok": ok,
    }
