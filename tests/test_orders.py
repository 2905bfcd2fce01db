"""ARMA likelihoods of any order against the normal density, and the search for their maxima."""

import numpy as np
import pytest

from viewcast.functions import arima, arma
from viewcast.operators import orders


def _simulated(phi, theta, days, seed, mean=0.0):
    """Made-up differences of an ARMA process."""
    shocks = np.random.default_rng(seed).standard_normal(days + 200)
    w = np.zeros(len(shocks))
    for t in range(2, len(w)):
        w[t] = sum(c * w[t - 1 - k] for k, c in enumerate(phi)) + shocks[t] + sum(c * shocks[t - 1 - k] for k, c in enumerate(theta))
    return w[200:] + mean


def _density(w, phi, theta):
    """Log-density of the series at its best mean and variance, from the full covariance matrix."""
    weights = np.zeros(4000)
    weights[0] = 1.0
    for k in range(1, len(weights)):
        weights[k] = (theta[k - 1] if k <= len(theta) else 0.0) + sum(c * weights[k - 1 - j] for j, c in enumerate(phi) if k > j)
    covariance = np.array([weights[: len(weights) - k] @ weights[k:] for k in range(len(w))])
    covariance = covariance[np.abs(np.subtract.outer(range(len(w)), range(len(w))))]
    inverse, ones = np.linalg.inv(covariance), np.ones(len(w))
    away = w - ones @ inverse @ w / (ones @ inverse @ ones)
    variance = away @ inverse @ away / len(w)
    return -len(w) / 2 * (np.log(2 * np.pi * variance) + 1) - np.linalg.slogdet(covariance)[1] / 2


@pytest.mark.parametrize("phi,theta", [([], []), ([0.6], []), ([], [0.5, -0.3]), ([0.5, -0.4], [0.7]), ([1.2, -0.6], [-0.9, 0.3]), ([0.3, 0.1, -0.5], [0.2])])
def test_likelihood_is_the_normal_density(phi, theta):
    w = _simulated([0.4], [0.2], 45, seed=len(phi), mean=0.3)
    found, _, _ = arma.likelihood(w[None], np.array([0]), np.array([phi]).reshape(1, -1), np.array([theta]).reshape(1, -1))
    assert found[0] == pytest.approx(_density(w, phi, theta), abs=1e-8)


def test_every_angle_is_stable():
    angles = np.random.default_rng(3).uniform(-np.pi, np.pi, (300, 3))
    angles[:20] = np.pi / 2
    for own in arma.coefficients(angles):
        assert np.abs(np.roots(np.append(1.0, -own))).max() <= arma.BOUND + 1e-4


def test_search_beats_random_points_and_agrees_with_the_fixed_order():
    w = np.stack([_simulated([0.6, -0.3], [0.5], 200, 5), _simulated([0.9], [-0.8], 200, 6)])
    assert arma.fit(w, 1, 1)[0] == pytest.approx(arima.fit(w, np.array([200]))["loglik"][:, 0], abs=1e-3)
    best, _ = arma.fit(w, 2, 2)
    angles = np.random.default_rng(4).uniform(-np.pi / 2, np.pi / 2, (8000, 4))
    for n in range(2):
        tried = arma.likelihood(w, np.full(8000, n), arma.coefficients(angles[:, :2]), -arma.coefficients(angles[:, 2:]))[0]
        assert best[n] >= tried.max() - 0.01


def test_selection_on_simulated_series(spark):
    views = {
        "noise": np.exp(np.cumsum(0.1 * _simulated([], [], 400, 1))),
        "second order": np.exp(np.cumsum(0.1 * _simulated([1.1, -0.7], [], 400, 2))),
        "average": np.exp(np.cumsum(0.1 * _simulated([], [0.9], 400, 3))),
        "zeros": np.zeros(401),
        "flat": np.ones(401),
    }
    series = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in views.items()], "name string, xs array<double>").withColumnRenamed("xs", "values")
    rows = orders.select_order(orders.order_likelihoods(series, ["name"]), ["name"]).collect()
    assert len(rows) == 9 * len(views)
    chosen = {r.name: r for r in rows if r.selected}
    assert set(chosen) == {"noise", "second order", "average"}
    assert all(c.aic == min(r.aic for r in rows if r.name == name) == -2 * c.loglik + 2 * (c.p + c.q + 2) for name, c in chosen.items())
    assert chosen["second order"].p == 2 and chosen["average"].q > 0
    assert all(r.loglik is None and r.aic is None for r in rows if r.name in ("zeros", "flat"))
    found = {(r.name, r.p, r.q): r.loglik for r in rows if r.loglik is not None}
    for (name, p, q), value in found.items():
        assert value <= min(found.get((name, p + 1, q), np.inf), found.get((name, p, q + 1), np.inf)) + 1e-6
