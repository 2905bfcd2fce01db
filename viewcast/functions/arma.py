"""ARMA(p, q) around a mean: exact Gaussian likelihood of any order, and its maximum.

The likelihood comes from a Kalman filter over many candidates at once. Its state holds the
process and what is already known of its next values; the process itself is observed, so the first row
of the state's covariance is zero after every observation. Predictions are affine in the mean, so one
pass over the series and a series of ones yields the best mean and variance in closed form.

The search moves in angles. The sine of an angle is a partial autocorrelation, and any partial
autocorrelations from -1 to 1 give coefficients whose inverse roots lie in the unit disc; scaled
coefficients keep them within ``BOUND``. So every point is admissible, and a maximum on the bound is
an ordinary one with zero slope.
"""

from __future__ import annotations

import numpy as np

from viewcast.functions.arima import BOUND, LOG_2PI

#: Grid points per angle by the number of angles: a few thousand candidates at most.
GRID = {1: 81, 2: 41, 3: 15, 4: 9}
STARTS = 8
#: Moduli of the autoregressive and the moving-average roots of a cycle.
RADII = [(0.998, 0.97), (0.97, 0.998), (0.985, 0.9), (0.9, 0.985)]
#: Steps of the climb, the width of its differences, and the lengths it tries along each direction.
CLIMBS = 25
WIDTH = 2e-3
LENGTHS = np.array([1.0, 0.5, 0.2, 0.05, 0.01, 2.0, 4.0])
#: Log-likelihood by which a step must gain for the climb to go on.
LEAST_GAIN = 1e-6


def coefficients(angles: np.ndarray) -> np.ndarray:
    """Autoregressive coefficients for angles ``(lanes, order)``."""
    partial = np.sin(angles)
    found = np.zeros_like(partial)
    for k in range(partial.shape[1]):
        before = found[:, :k].copy()
        found[:, :k] = before - partial[:, k : k + 1] * before[:, ::-1]
        found[:, k] = partial[:, k]
    return found * BOUND ** np.arange(1, partial.shape[1] + 1)


def likelihood(w: np.ndarray, lane_series: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(loglik, mu, sigma2)`` at the best mean and variance for each lane.

    Lane ``i`` runs series ``w[lane_series[i]]`` with coefficients ``phi[i]`` and ``theta[i]``::

        w_t - mu = sum_j phi_j (w_(t-j) - mu) + e_t + sum_j theta_j e_(t-j)
    """
    lanes, size = len(lane_series), max(phi.shape[1], theta.shape[1] + 1)
    phi = np.hstack((phi, np.zeros((lanes, size - phi.shape[1]))))
    shock = np.hstack((np.ones((lanes, 1)), theta, np.zeros((lanes, size - 1 - theta.shape[1]))))
    start = _stationary(phi, shock)
    noise = shock[:, :, None] * shock[:, None, :]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    spread = {(i, j): start[:, i, j].copy() for i, j in pairs}
    noise = {(i, j): noise[:, i, j].copy() for i, j in pairs}
    phi = phi.T.copy()
    state = np.zeros((size, 2, lanes))
    observed = np.ones((2, lanes))
    sums, logs, product = np.zeros((3, lanes)), np.zeros(lanes), np.ones(lanes)
    by_day = np.ascontiguousarray(w.T)
    for t in range(w.shape[1]):
        observed[0] = by_day[t].take(lane_series)
        variance = spread[0, 0]
        error = observed - state[0]
        scaled = error / variance
        sums[0] += error[0] * scaled[0]
        sums[1] += error[1] * scaled[0]
        sums[2] += error[1] * scaled[1]
        product *= variance
        if t % 32 == 31:
            logs += np.log(product)
            product[:] = 1.0
        known = [state[i] + spread[0, i] * scaled for i in range(1, size)]
        for i in range(size):
            state[i] = phi[i] * observed + (known[i] if i + 1 < size else 0.0)
        gain = [spread[0, i] / variance for i in range(1, size)]
        spread = {
            (i, j): noise[i, j] + (spread[i + 1, j + 1] - gain[i] * spread[0, j + 1] if j + 1 < size else 0.0) for i, j in pairs
        }
    m = w.shape[1]
    with np.errstate(divide="ignore", invalid="ignore"):
        mu = sums[1] / sums[2]
        sigma2 = (sums[0] - sums[1] * mu) / m
        loglik = -(m / 2) * (LOG_2PI + np.log(sigma2) + 1) - (logs + np.log(product)) / 2
    return np.where(np.isfinite(loglik), loglik, -np.inf), mu, sigma2


def _stationary(phi: np.ndarray, shock: np.ndarray) -> np.ndarray:
    """Covariance of the state before the first observation: the sum of all earlier shocks, doubled up."""
    size = phi.shape[1]
    move = np.zeros((len(phi), size, size))
    move[:, :, 0] = phi
    move[:, np.arange(size - 1), np.arange(1, size)] = 1.0
    total = shock[:, :, None] * shock[:, None, :]
    for _ in range(17):
        total = total + move @ total @ move.transpose(0, 2, 1)
        move = move @ move
    return total


def fit(w: np.ndarray, p: int, q: int, known: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Largest log-likelihood of ARMA(p, q) and its angles for each series of ``w`` (series, days).

    ``known`` holds further starts ``(series, p + q)``, such as the maxima of smaller orders.
    """
    count, size = len(w), p + q
    if not size:
        return likelihood(w, np.arange(count), np.zeros((count, 0)), np.zeros((count, 0)))[0], np.zeros((count, 0))

    def value(series: np.ndarray, angles: np.ndarray) -> np.ndarray:
        return likelihood(w, series, coefficients(angles[:, :p]), -coefficients(angles[:, p:]))[0]

    side = np.linspace(-np.pi / 2, np.pi / 2, GRID[min(size, max(GRID))])
    grid = np.stack(np.meshgrid(*[side] * size, indexing="ij"), axis=-1).reshape(-1, size)
    scans = [(grid, [len(side)] * size)] + [(c, [len(c)]) for c in _cycles(p, q, w.shape[1])]
    starts = []
    for n in range(count):
        for candidates, shape in scans:
            best = _peaks(value(np.full(len(candidates), n), candidates).reshape(shape))[:STARTS]
            starts.append(candidates[np.resize(best, STARTS)])
    starts = np.concatenate(starts).reshape(count, -1, size)
    points = np.concatenate([starts, *[k[:, None] for k in known or []]], axis=1)
    each = points.shape[1]
    found, points = _climb(value, np.repeat(np.arange(count), each), points.reshape(-1, size))
    best = found.reshape(count, each).argmax(axis=1) + each * np.arange(count)
    return found[best], points[best]


def _cycles(p: int, q: int, days: int) -> list[np.ndarray]:
    """Starts at every frequency that ``days`` values can tell apart, one array for each pair of ``RADII``.

    A pair of autoregressive roots that nearly cancels a pair of moving-average ones describes a lasting cycle. Its maximum
    is too narrow for the grid.
    """
    if min(p, q) < 2:
        return []
    turn = np.linspace(0, np.pi, 2 * days)
    out = []
    for radii in RADII:
        points = np.zeros((len(turn), p + q))
        for first, radius in zip((0, p), radii):
            second = -((radius / BOUND) ** 2)
            points[:, first] = np.arcsin(2 * radius / BOUND * np.cos(turn) / (1 - second))
            points[:, first + 1] = np.arcsin(second)
        out.append(points)
    return out


def _peaks(values: np.ndarray) -> np.ndarray:
    """Flat places of the grid points that no neighbour along an axis exceeds, best first."""
    peak = np.isfinite(values)
    for axis in range(values.ndim):
        ahead = np.diff(values, axis=axis, append=-np.inf) <= 0
        behind = np.diff(values, axis=axis, prepend=-np.inf) >= 0
        peak &= ahead & behind
    places = np.flatnonzero(peak)
    places = places if len(places) else np.array([values.argmax()])
    return places[np.argsort(-values.ravel()[places], kind="stable")]


def _climb(value, series: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Newton steps from every point at once, with slopes and curvature from differences.

    Where the surface curves upwards its curvature counts with the opposite sign, so that a step always leads uphill.
    """
    size = points.shape[1]
    axes = np.eye(size) * WIDTH
    upper = [(i, j) for i in range(size) for j in range(i + 1, size)]
    moves = np.concatenate([np.zeros((1, size)), axes, -axes, *[[axes[i] + axes[j]] for i, j in upper]])
    best = value(series, points)
    active = np.arange(len(points))
    for _ in range(CLIMBS):
        at, own = points[active], series[active]
        around = value(np.repeat(own, len(moves)), (at[:, None] + moves).reshape(-1, size)).reshape(-1, len(moves))
        ahead, behind = around[:, 1 : size + 1], around[:, size + 1 : 2 * size + 1]
        slope = (ahead - behind) / (2 * WIDTH)
        curve = np.zeros((len(at), size, size))
        curve[:, range(size), range(size)] = (ahead + behind - 2 * around[:, :1]) / WIDTH**2
        for n, (i, j) in enumerate(upper):
            curve[:, i, j] = curve[:, j, i] = (around[:, 2 * size + 1 + n] - ahead[:, i] - ahead[:, j] + around[:, 0]) / WIDTH**2
        usable = np.isfinite(around).all(axis=1)
        strength, directions = np.linalg.eigh(np.where(usable[:, None, None], curve, 0.0))
        along = np.einsum("nij,ni->nj", directions, np.where(usable[:, None], slope, 0.0)) / np.maximum(np.abs(strength), 1.0)
        step = np.einsum("nij,nj->ni", directions, along)
        step /= np.maximum(1.0, np.linalg.norm(step, axis=1, keepdims=True) / 0.5)
        tried = at[:, None] + LENGTHS[:, None] * step[:, None]
        found = value(np.repeat(own, len(LENGTHS)), tried.reshape(-1, size)).reshape(-1, len(LENGTHS))
        pick = found.argmax(axis=1)
        top = found[np.arange(len(at)), pick]
        better = top > best[active] + LEAST_GAIN
        points[active[better]], best[active[better]] = tried[better, pick[better]], top[better]
        active = active[better]
        if not len(active):
            break
    return best, points
