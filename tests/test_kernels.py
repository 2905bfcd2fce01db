"""Numerical kernels against a deterministic ARIMA(1,1,1) series with known values."""

import math

import numpy as np
import pytest

from viewcast.functions import arima, correlogram, unitroot
from viewcast.operators import modeling


def lcg_series(n=549):
    """Log-ARMA(1,1) with drift driven by a Park-Miller generator (seed 42)."""
    s = 42
    e = []
    for _ in range(n):
        s = 48271 * s % 2147483647
        e.append(s / 2147483647 - 0.5)
    y = math.log(1000.0)
    z = 0.0
    out = [1000.0]
    for t in range(1, n):
        z = 0.5 * z + 0.2 * (e[t] + 0.3 * e[t - 1])
        y = y + 0.001 + z
        out.append(math.exp(y))
    return np.array(out)


@pytest.fixture(scope="module")
def x():
    return lcg_series()


def test_series_values(x):
    assert x[[0, 1, 2]] == pytest.approx([1000.0, 985.436309, 936.259575], abs=1e-6)
    assert x[548] == pytest.approx(13484.575113, abs=1e-6)


def test_fixed_parameter_likelihood(x):
    w = np.diff(np.log(x))[None, :]
    ev = arima.evaluate(w, 0.001, 0.5, 0.3)
    assert ev["loglik"][0] == pytest.approx(786.817667, abs=1e-6)
    assert ev["sigma2"][0] == pytest.approx(0.003310416, abs=1e-9)
    assert ev["rss"][0] == pytest.approx(1.814292, abs=1e-6)
    assert math.exp(math.log(x[-1]) + 0.001 + ev["h_next"][0]) == pytest.approx(12522.399205, abs=1e-4)


def test_likelihood_matches_dense_covariance(x):
    """The innovations likelihood equals the Gaussian likelihood with the full
    ARMA(1,1) autocovariance matrix (checked on a short prefix)."""
    w = np.diff(np.log(x))[:60]
    mu, phi, theta = 0.001, 0.5, 0.3
    m = len(w)
    g0 = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    g1 = (1 + phi * theta) * (phi + theta) / (1 - phi**2)
    gam = np.array([g0, g1] + [g1 * phi ** (k - 1) for k in range(2, m)])
    cov = gam[np.abs(np.subtract.outer(np.arange(m), np.arange(m)))]
    z = w - mu
    quad = z @ np.linalg.solve(cov, z)
    sigma2 = quad / m
    _, logdet = np.linalg.slogdet(cov)
    dense = -(m / 2) * (math.log(2 * math.pi * sigma2) + 1) - 0.5 * logdet
    assert arima.evaluate(w[None, :], mu, phi, theta)["loglik"][0] == pytest.approx(dense, abs=1e-8)


def test_estimation(x):
    w = np.diff(np.log(x))[None, :]
    fit = arima.fit(w, np.array([548]))
    assert fit["mu"][0, 0] == pytest.approx(0.00443, abs=1e-3)
    assert fit["phi"][0, 0] == pytest.approx(0.4975, abs=1e-3)
    assert fit["theta"][0, 0] == pytest.approx(0.3800, abs=1e-3)
    assert fit["loglik"][0, 0] == pytest.approx(788.6709, abs=1e-3)
    # The maximum is at least the likelihood at the generating parameters.
    assert fit["loglik"][0, 0] >= arima.evaluate(w, 0.001, 0.5, 0.3)["loglik"][0]


def test_walk_forward_mape(x):
    y = np.log(x)
    w = np.diff(y)[None, :]
    pref = np.arange(448, 548)
    fit = arima.fit(w, pref)
    fc = np.exp(y[pref] + fit["mu"][0] + fit["h_next"][0])
    ape = 100 * np.abs(fc - x[pref + 1]) / x[pref + 1]
    assert ape.mean() == pytest.approx(5.083, abs=1e-2)
    fixed = arima.fixed_origins(w, 0.001, 0.5, 0.3, pref)[0]
    ape_fixed = 100 * np.abs(np.exp(y[pref] + fixed) - x[pref + 1]) / x[pref + 1]
    assert ape_fixed[0] == pytest.approx(6.820580, abs=1e-6)
    assert ape_fixed.mean() == pytest.approx(5.064934, abs=1e-6)


def test_refits_reach_a_denser_search(x):
    """Series whose moving-average part is close to its bound have narrow peaks there."""
    rng = np.random.default_rng(5)
    e = rng.normal(0, 0.1, (8, 549))
    w = e[:, 1:] - np.linspace(0.9, 0.995, 8)[:, None] * e[:, :-1]
    w[:, 1:] += 0.2 * w[:, :-1]
    pref = np.arange(488, 548, 5)
    found = arima.fit(w, pref)["loglik"]
    dense = arima.fit(w, pref, grid_points=120, starts=5, margin=8.0, iterations=30)["loglik"]
    assert (dense - found).max() < 0.01
    assert (dense - found > 1e-3).mean() <= 0.02


def test_no_leakage(x):
    """Changing day t never changes a forecast for day t or earlier."""
    y = np.log(x)
    w = np.diff(y)
    pref = np.array([470, 500])
    base = arima.fit(w[None, :], pref)
    w2 = w.copy()
    w2[500:] += 0.3
    moved = arima.fit(w2[None, :], pref)
    assert moved["h_next"][0, 0] == pytest.approx(base["h_next"][0, 0], abs=1e-12)
    assert moved["mu"][0, 0] == pytest.approx(base["mu"][0, 0], abs=1e-12)


def test_adf(x):
    raw = unitroot.adf(x[None, :])
    assert raw["statistic"][0] == pytest.approx(1.532922, abs=1e-6)
    assert raw["p_value"][0] == pytest.approx(0.997642, abs=1e-6)
    assert raw["used_lag"][0] == 18 and raw["nobs"][0] == 530
    crit = [unitroot.critical_value(c, 530) for c in (unitroot.CRIT_1PCT, unitroot.CRIT_5PCT, unitroot.CRIT_10PCT)]
    assert crit == pytest.approx([-3.442749, -2.867009, -2.569683], abs=1e-6)
    ld = unitroot.adf(np.diff(np.log(x))[None, :])
    assert ld["statistic"][0] == pytest.approx(-7.956600, abs=1e-6)
    assert ld["p_value"][0] == pytest.approx(3.03e-12, rel=1e-2)
    assert ld["used_lag"][0] == 5 and ld["nobs"][0] == 542


def test_adf_scale_invariant_and_degenerate(x):
    a = unitroot.adf(np.stack([x, 1000 * x, np.full_like(x, 7.0)]))
    assert a["statistic"][1] == pytest.approx(a["statistic"][0], abs=1e-8)
    assert not a["ok"][2] and np.isnan(a["statistic"][2])


def test_acf_pacf(x):
    w = np.diff(np.log(x))[None, :]
    assert correlogram.acf(w)[0, [1, 2, 3, 30]] == pytest.approx([0.687011, 0.358251, 0.211714, -0.019139], abs=1e-6)
    assert correlogram.pacf(w)[0, [1, 2, 3, 30]] == pytest.approx([0.688267, -0.216893, 0.121644, -0.017619], abs=1e-6)


def test_pacf_matches_toeplitz_solves(x):
    w = np.diff(np.log(x))
    s = correlogram.lag_sums(w[None, :], 8)[0]
    g = s / (len(w) - np.arange(9))
    p = correlogram.pacf(w[None, :], 8)[0]
    for k in range(1, 9):
        mat = g[np.abs(np.subtract.outer(np.arange(k), np.arange(k)))]
        sol = np.linalg.solve(mat, g[1 : k + 1])
        assert p[k] == pytest.approx(sol[-1], abs=1e-10)


def test_fit_reaches_dense_grid_maximum_near_the_bound():
    """A near non-invertible MA part puts the maximum on a narrow ridge close to
    theta = -1; the fit must be at least as good as every point of a dense grid."""
    s = 7
    e = []
    for _ in range(549):
        s = 48271 * s % 2147483647
        e.append(s / 2147483647 - 0.5)
    e = np.array(e)
    w = np.zeros(548)
    for t in range(1, 548):
        w[t] = 0.3 * w[t - 1] + e[t] - 0.97 * e[t - 1]
    w = w[None, :] * 0.1
    fit = arima.fit(w, np.array([548]))
    grid = np.linspace(-0.999, 0.999, 150)
    gp, gt = np.meshgrid(grid, grid, indexing="ij")
    stats = arima._scan_prefixes(w, np.zeros(gp.size, dtype=int), gp.ravel(), gt.ravel(), np.array([548]))
    ll, _, _ = arima._concentrated(*(v[:, 0] for v in stats), 548.0)
    assert fit["loglik"][0, 0] >= np.nanmax(ll) - 1e-9


def test_surface_equals_the_exact_likelihood():
    """One scan gives the likelihood of every prefix at any parameters, the bounds included."""
    rng = np.random.default_rng(11)
    w, prefixes = rng.normal(0, 0.2, (3, 548)), np.array([2, 60, 548])
    surface = arima.Surface(w, prefixes, 0.08)
    series, prefix = rng.integers(0, 3, 500), rng.integers(0, 3, 500)
    phi, theta = rng.uniform(-arima.BOUND, arima.BOUND, 500), np.tanh(rng.uniform(-3.8, 3.8, 500))
    phi[:4], theta[:4] = arima.BOUND * np.array([1, 1, -1, -1]), arima.BOUND * np.array([1, -1, 1, -1])
    *sums, _, _ = arima._scan(w, series, phi, theta, prefixes[prefix])
    exact, _, _ = arima._concentrated(*sums, prefixes[prefix].astype(float))
    assert surface.at(series, prefix, phi, theta) == pytest.approx(exact, abs=1e-3)
    grid = surface.grid(2, phi)
    n = len(grid)
    sums = arima._scan_prefixes(w, np.full(n, 1), np.full(n, phi[9]), surface.theta[surface.inside], prefixes)
    assert grid[:, 1, 9] == pytest.approx(arima._concentrated(*(s[:, 2] for s in sums), 548.0)[0], abs=1e-6)


def test_standard_errors_take_one_pass_over_the_series(monkeypatch):
    """All points around the maxima of all series are evaluated together."""
    rng = np.random.default_rng(3)
    w = rng.normal(0, 0.2, (5, 200))
    calls, evaluate = [], arima.evaluate
    monkeypatch.setattr(arima, "evaluate", lambda *args: calls.append(len(args[0])) or evaluate(*args))
    params = np.tile([0.0, 0.3, -0.2], (5, 1))
    found = modeling._hessians(w, params)
    assert calls == [5 * 19]
    step = 1e-3
    around = [evaluate(w, 0.0, 0.3 + k * step, -0.2)["loglik"] for k in (-1, 0, 1)]
    assert found[:, 1, 1] == pytest.approx((around[0] - 2 * around[1] + around[2]) / step**2, rel=1e-3)
