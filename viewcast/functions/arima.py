"""ARIMA(1,1,1) with drift: exact Gaussian likelihood, estimation and forecasts.

The model works on the differences ``w_t = y_t - y_(t-1)`` of a log series::

    w_t - mu = phi * (w_(t-1) - mu) + e_t + theta * e_(t-1)

The exact likelihood comes from the innovations recursion (Brockwell and Davis,
1991)::

    h_1 = 0                            r_1 = (1 + 2 phi theta + theta^2) / (1 - phi^2)
    v_t = w_t - mu - h_t               h_(t+1) = phi (w_t - mu) + theta v_t / r_t
    r_(t+1) = 1 + theta^2 - theta^2 / r_t
    sigma2 = (1/m) sum v_t^2 / r_t
    loglik = -(m/2) (ln(2 pi sigma2) + 1) - (1/2) sum ln r_t

Everything here is NumPy over many series at once. ``v_t`` and ``h_t`` are affine in
``mu`` (``v = vA - mu vB``), so one scan at fixed ``(phi, theta)`` yields the
concentrated likelihood in closed form for every prefix of the series. A single
scan therefore scores a candidate for all walk-forward origins at once, and the
search over ``mu`` is never needed.

The likelihood surface that the search climbs takes one scan too, see ``Surface``.

These kernels run inside Spark tasks (``mapInPandas``); Spark decides which
series reach which task.
"""

from __future__ import annotations

import math

import numpy as np

BOUND = 0.999
LOG_2PI = math.log(2.0 * math.pi)
#: Rounds in which the prefixes of a series try the maxima of shorter ones, and the gain in
#: log-likelihood and first step with which one starts again from such a point.
EXCHANGES = 3
EXCHANGE_GAIN = 1e-5
RESTART_STEP = 0.01
#: Shares of the shortest prefix that are fitted along, to lend it their maxima.
HELPERS = np.array([0.8, 0.84, 0.876, 0.912, 0.94, 0.967, 0.985])


def _scan(w, lane_series, phi, theta, lane_prefix):
    """Run the two innovations recursions for many lanes.

    ``w`` is ``(S, m)``; lane ``i`` runs series ``lane_series[i]`` at
    ``(phi[i], theta[i])`` and stops accumulating after ``lane_prefix[i]``
    differences. Returns the sufficient statistics of each lane at its prefix and the
    one-step-ahead state ``(hA, hB)`` for the difference right after the prefix.
    """
    n_lanes = phi.shape[0]
    wt_all = np.ascontiguousarray(w.T)
    th2 = theta * theta
    one_th2 = 1.0 + th2
    r = (1.0 + 2.0 * phi * theta + th2) / (1.0 - phi * phi)
    ha = np.zeros(n_lanes)
    hb = np.zeros(n_lanes)
    saa = np.zeros(n_lanes)
    sab = np.zeros(n_lanes)
    sbb = np.zeros(n_lanes)
    prod_r = np.ones(n_lanes)
    log_r = np.zeros(n_lanes)
    out = np.zeros((7, n_lanes))
    # Lanes to snapshot after each step, grouped by prefix.
    order = np.argsort(lane_prefix, kind="stable")
    bounds = np.searchsorted(lane_prefix[order], np.arange(int(lane_prefix.max()) + 2))
    for t in range(int(lane_prefix.max()) if n_lanes else 0):
        wt = wt_all[t].take(lane_series)
        va = wt - ha
        vb = 1.0 - hb
        inv_r = 1.0 / r
        tva = va * inv_r
        tvb = vb * inv_r
        saa += va * tva
        sab += vb * tva
        sbb += vb * tvb
        prod_r *= r
        ha = phi * wt
        ha += theta * tva
        hb = phi + theta * tvb
        r = one_th2 - th2 * inv_r
        if t % 64 == 63:
            log_r += np.log(prod_r)
            prod_r.fill(1.0)
        lo, hi = bounds[t + 1], bounds[t + 2]
        if hi > lo:
            idx = order[lo:hi]
            out[0, idx] = saa[idx]
            out[1, idx] = sab[idx]
            out[2, idx] = sbb[idx]
            out[3, idx] = log_r[idx] + np.log(prod_r[idx])
            out[4, idx] = ha[idx]
            out[5, idx] = hb[idx]
    return out[0], out[1], out[2], out[3], out[4], out[5]


def _concentrated(saa, sab, sbb, slr, m):
    """Profile out ``mu`` and ``sigma2``; return ``(loglik, mu, sigma2)``."""
    mu = sab / sbb
    sigma2 = (saa - sab * mu) / m
    sigma2 = np.maximum(sigma2, 1e-300)
    loglik = -(m / 2.0) * (LOG_2PI + np.log(sigma2) + 1.0) - 0.5 * slr
    return loglik, mu, sigma2


def _grid(points):
    """Candidate values: evenly spaced over the admissible range, and closer together near its
    bounds, where narrow peaks would otherwise fall between two of them."""
    near = BOUND - np.array([0.003, 0.009, 0.02, 0.035])
    return np.unique(np.concatenate((np.linspace(-BOUND, BOUND, points), near, -near)))


class Surface:
    """Log-likelihood of every series and prefix at any ``(phi, theta)``, from one scan of the series.

    ``u_t = w_t - phi w_(t-1)`` is a moving average of known ``theta``, but for the variance of its first value.
    So the likelihood at any ``phi`` follows in closed form from a few products of the series, its lag, a constant and
    the first day, all filtered by ``theta`` alone. The scan adds these up for a row of ``theta``, evenly
    spaced in ``atanh(theta)``; between them the products are interpolated.
    """

    POINTS = 8

    def __init__(self, w, prefixes, spacing):
        self.prefixes, self.spacing = prefixes, spacing
        half = int(np.ceil(np.arctanh(BOUND) / spacing)) + self.POINTS // 2
        self.first = -half * spacing
        self.theta = np.tanh(np.arange(-half, half + 1) * spacing)
        beyond = int((self.theta > BOUND).sum())
        self.inside = slice(beyond, len(self.theta) - beyond)
        offsets = np.arange(self.POINTS)
        gaps = offsets[:, None] - offsets + np.eye(self.POINTS)
        self.scale = 1.0 / gaps.prod(axis=1)
        self._scan(w)

    def _scan(self, w):
        """Fills ``series``, (products, prefixes, series, theta), and ``fixed``, the terms that hold for all series."""
        n_series, n_theta = w.shape[0], self.theta.shape[0]
        square = self.theta**2
        r = 1.0 + square
        log_r, factor = np.zeros(n_theta), np.zeros(n_theta)
        one, start = np.zeros(n_theta), np.zeros(n_theta)
        fixed = np.zeros((3, n_theta))
        both = np.zeros((2, n_series, n_theta))
        scaled, work = np.empty_like(both), np.empty_like(both)
        squares, ones, starts, cross = np.zeros_like(both), np.zeros_like(both), np.zeros_like(both), np.zeros_like(both[0])
        now = np.zeros((2, n_series, 1))
        slot = {int(p): j for j, p in enumerate(self.prefixes)}
        self.series = np.empty((7, len(slot), n_series, n_theta))
        self.fixed = np.empty((4, len(slot), n_theta))
        for t in range(int(self.prefixes.max())):
            now[1] = now[0]
            now[0, :, 0] = w[:, t]
            both *= factor
            np.subtract(now, both, out=both)
            one = 1.0 - factor * one
            start = float(t == 0) - factor * start
            inverse = 1.0 / r
            np.multiply(both, inverse, out=scaled)
            squares += np.multiply(scaled, both, out=work)
            cross += np.multiply(scaled[0], both[1], out=work[0])
            ones += np.multiply(scaled, one, out=work)
            starts += np.multiply(scaled, start, out=work)
            fixed += np.stack((one * one, one * start, start * start)) * inverse
            log_r += np.log(r)
            factor = self.theta * inverse
            r = 1.0 + square - square * inverse
            j = slot.get(t + 1)
            if j is not None:
                self.series[:, j] = squares[0], cross, squares[1], *ones, *starts
                self.fixed[:, j] = *fixed, log_r

    @staticmethod
    def _terms(fixed, phi, theta):
        """What the likelihood at ``(phi, theta)`` takes from no series."""
        one_one, one_start, start_start, log_r = fixed
        extra = (1.0 + 2.0 * phi * theta + theta**2) / (1.0 - phi**2) - 1.0 - theta**2
        ratio = 1.0 + extra * start_start
        share = extra / ratio
        first = (1.0 - phi) * one_start + phi * start_start
        sbb = (1.0 - phi) ** 2 * one_one + 2.0 * phi * (1.0 - phi) * one_start + phi**2 * start_start - share * first**2
        return share, phi - share * first, sbb, log_r + np.log(ratio)

    @staticmethod
    def _loglik(series, terms, phi, m):
        square, cross, lagged, one, lag_one, start, lag_start = series
        share, weight, sbb, slr = terms
        begin = start - phi * lag_start
        saa = square - phi * (2.0 * cross - phi * lagged) - share * begin**2
        sab = (1.0 - phi) * (one - phi * lag_one) + weight * begin
        ll, _, _ = _concentrated(saa, sab, sbb, slr, m)
        return np.where(np.isfinite(ll), ll, -np.inf)

    def grid(self, j, phi):
        """Log-likelihoods ``(theta, series, phi)`` of prefix ``j`` at the scanned ``theta`` within the bound."""
        theta = self.theta[self.inside, None]
        share, weight, sbb, slr = self._terms(self.fixed[:, j, self.inside, None], phi, theta)
        square, cross, lagged, one, lag_one, start, lag_start = self.series[:, j, :, self.inside]
        products = np.stack((square, cross, lagged, start**2, start * lag_start, lag_start**2)).T
        lag = np.broadcast_to(phi, share.shape)
        saa = products @ np.stack((np.ones_like(lag), -2.0 * lag, lag**2, -share, 2.0 * lag * share, -(lag**2) * share), axis=1)
        sab = np.stack((one, lag_one, start, lag_start)).T @ np.stack((1.0 - lag, lag * (lag - 1.0), weight, -lag * weight), axis=1)
        sab *= sab
        sab *= (1.0 / sbb)[:, None]
        saa -= sab
        m = float(self.prefixes[j])
        ll = np.log(np.maximum(saa, 1e-300 * m, out=saa), out=saa)
        ll *= -m / 2.0
        ll -= (m / 2.0 * (LOG_2PI + 1.0 - np.log(m)) + 0.5 * slr)[:, None]
        return ll

    def at(self, series, prefix, phi, theta):
        """Log-likelihoods of many points; ``series`` and ``prefix`` number theirs."""
        place = (np.arctanh(theta) - self.first) / self.spacing
        low = np.floor(place).astype(np.int64) - self.POINTS // 2 + 1
        away = (place - low)[:, None] - np.arange(self.POINTS)
        before = np.cumprod(np.hstack((np.ones((len(away), 1)), away[:, :-1])), axis=1)
        after = np.cumprod(np.hstack((np.ones((len(away), 1)), away[:, :0:-1])), axis=1)[:, ::-1]
        weights = before * after * self.scale
        near = low[:, None] + np.arange(self.POINTS)
        n_series, n_theta = self.series.shape[2:]
        rows = prefix[:, None] * n_theta + near
        fixed = [np.einsum("ij,ij->i", x.ravel().take(rows), weights) for x in self.fixed]
        rows = (prefix * n_series + series)[:, None] * n_theta + near
        found = [np.einsum("ij,ij->i", x.ravel().take(rows), weights) for x in self.series]
        return self._loglik(found, self._terms(fixed, phi, theta), phi, self.prefixes[prefix].astype(np.float64))


def fit(w, prefixes, grid_points=40, iterations=14, starts=2, margin=3.0):
    """Maximum-likelihood ``(mu, phi, theta)`` for each series and each prefix.

    ``w`` is ``(S, m)`` differences; ``prefixes`` is a 1-D array of prefix lengths
    (number of differences used). Returns a dict of ``(S, P)`` arrays: ``mu, phi,
    theta, sigma2, loglik, h_next`` where ``h_next`` is the one-step-ahead
    prediction of the difference after the prefix, excluding ``mu``.

    Search: one scan of the series gives the likelihood surface of every prefix. From the best
    ``starts`` local maxima on a coarse grid, a shrinking pattern search climbs it with a
    quadratic (Newton) candidate per step, all vectorised. A narrow peak missed this
    way is usually met for a slightly shorter prefix, so every prefix also tries the
    maxima of shorter ones; it never uses data behind its own end.
    ``mu`` and ``sigma2`` are always profiled out exactly, and the results are those of the exact
    recursion at the maximum.
    """
    w = np.asarray(w, dtype=np.float64)
    wanted = np.asarray(prefixes, dtype=np.int64)
    helpers = np.maximum(1, np.round(wanted.min() * HELPERS).astype(np.int64))
    prefixes = np.unique(np.concatenate((helpers, wanted)))
    n_series = w.shape[0]
    n_pref = prefixes.shape[0]
    surface = Surface(w, prefixes, 3.2 / grid_points)
    phi, theta = _grid(grid_points), surface.theta[surface.inside]
    shape = theta.shape[0], phi.shape[0]

    # Stage 1: the best ``starts`` local maxima of the grid. The surface can have several, so all
    # are refined and the best result is kept.
    found, found_ll = np.zeros((n_pref, starts, n_series), np.int64), np.empty((n_pref, starts, n_series))
    every = np.arange(n_series)
    for j in range(n_pref):
        ll = surface.grid(j, phi)
        high = ll.copy()
        np.maximum(high[1:], ll[:-1], out=high[1:])
        np.maximum(high[:-1], ll[1:], out=high[:-1])
        around = high.copy()
        np.maximum(around[..., 1:], high[..., :-1], out=around[..., 1:])
        np.maximum(around[..., :-1], high[..., 1:], out=around[..., :-1])
        ranked = np.where(ll >= around, ll, -np.inf).transpose(1, 0, 2).reshape(n_series, -1)
        for k in range(starts):
            found[j, k] = ranked.argmax(axis=1)
            found_ll[j, k] = ranked[every, found[j, k]]
            ranked[every, found[j, k]] = -np.inf

    # Stage 2: local refinement per series, prefix and start. A further start is refined only when
    # it is within ``margin`` of the best.
    found, found_ll = found.transpose(2, 0, 1), found_ll.transpose(2, 0, 1)
    use = np.isfinite(found_ll) & (found_ll >= found_ll[:, :, :1] - margin)
    use[:, :, 0] = True
    lanes_s, lanes_p, lanes_k = np.nonzero(use)
    at_theta, at_phi = np.unravel_index(found[use], shape)
    gap = np.diff(phi)
    step = np.maximum(np.append(gap, 0.0), np.append(0.0, gap))[at_phi]
    step = np.maximum(step, surface.spacing * (1.0 - theta[at_theta] ** 2))
    points = _refine(surface, lanes_s, lanes_p, phi[at_phi], theta[at_theta], found_ll[use], step, iterations)
    refined = np.full((3, *use.shape), -np.inf)
    refined[:, use] = points
    pick = refined[2].argmax(axis=2)[None, :, :, None]
    c_phi, c_th, c_ll = np.take_along_axis(refined, pick, axis=3).reshape(3, -1)
    lanes_s = np.repeat(every, n_pref)
    lanes_p = np.tile(np.arange(n_pref), n_series)

    # Stage 3: a prefix that gains by the maximum of a shorter one is refined again from there.
    for _ in range(EXCHANGES):
        t_phi, t_th, t_ll = _best_of_shorter(w, prefixes, c_phi, c_th)
        gain = np.flatnonzero(t_ll > c_ll + EXCHANGE_GAIN)
        if not gain.size:
            break
        c_phi[gain], c_th[gain], c_ll[gain] = _refine(
            surface, lanes_s[gain], lanes_p[gain], t_phi[gain], t_th[gain], t_ll[gain], np.full(gain.size, RESTART_STEP), iterations
        )
    lengths = prefixes[lanes_p]
    saa, sab, sbb, slr, ha, hb = _scan(w, lanes_s, c_phi, c_th, lengths)
    ll, mu, sigma2 = _concentrated(saa, sab, sbb, slr, lengths.astype(np.float64))
    found = {"mu": mu, "phi": c_phi, "theta": c_th, "sigma2": sigma2, "loglik": ll, "h_next": ha - mu * hb}
    at = np.searchsorted(prefixes, wanted)
    return {k: v.reshape(n_series, n_pref)[:, at] for k, v in found.items()}


def _refine(surface, lanes_s, lanes_p, c_phi, c_th, c_ll, step, iterations):
    """Climbs from one start per lane; returns ``(phi, theta, loglik)`` of the best points met.

    A shrinking pattern search with a quadratic (Newton) candidate per step.
    """
    newton_phi = c_phi.copy()
    newton_th = c_th.copy()
    k = 7
    n_lanes = c_phi.shape[0]
    rows = np.arange(n_lanes)
    for _ in range(iterations):
        # Stencil in units of ``step`` around the best point: centre, two points per
        # axis and one diagonal. At a bound the axis points go inward only, so the
        # centre stays on the bound and the model along the bound is exact.
        a1, a2 = _axis_offsets(c_phi, step)
        b1, b2 = _axis_offsets(c_th, step)
        off_u = np.stack([np.zeros(n_lanes), a1, a2, np.zeros(n_lanes), np.zeros(n_lanes), a1], axis=1)
        off_v = np.stack([np.zeros(n_lanes), np.zeros(n_lanes), np.zeros(n_lanes), b1, b2, b1], axis=1)
        cand_phi = np.empty((n_lanes, k))
        cand_th = np.empty((n_lanes, k))
        cand_phi[:, :-1] = c_phi[:, None] + step[:, None] * off_u
        cand_th[:, :-1] = c_th[:, None] + step[:, None] * off_v
        cand_phi[:, -1] = newton_phi
        cand_th[:, -1] = newton_th
        cand_phi = np.clip(cand_phi, -BOUND, BOUND)
        cand_th = np.clip(cand_th, -BOUND, BOUND)
        ll = surface.at(np.repeat(lanes_s, k), np.repeat(lanes_p, k), cand_phi.ravel(), cand_th.ravel()).reshape(n_lanes, k)
        du, dv = _quadratic_step(ll[:, :6], off_u, off_v, c_phi, c_th, step)
        idx = np.argmax(ll, axis=1)
        top = ll[rows, idx]
        better = top > c_ll
        newton_phi = np.clip(c_phi + step * du, -BOUND, BOUND)
        newton_th = np.clip(c_th + step * dv, -BOUND, BOUND)
        c_phi = np.where(better, cand_phi[rows, idx], c_phi)
        c_th = np.where(better, cand_th[rows, idx], c_th)
        c_ll = np.where(better, top, c_ll)
        # Shrink only when the centre is still the best point; while some stencil or
        # Newton point improves, keep the step so narrow ridges can be followed.
        step = np.where(better, step, step / 3.0)
        step = np.maximum(step, 1e-7)
    return c_phi, c_th, c_ll


def _best_of_shorter(w, prefixes, phi, theta):
    """For each series and prefix, the best of the points ``(phi, theta)`` given for it and the shorter prefixes."""
    n_series, n_pref = w.shape[0], prefixes.shape[0]
    stats = _scan_prefixes(w, np.repeat(np.arange(n_series), n_pref), phi, theta, prefixes)
    ll, _, _ = _concentrated(*stats, prefixes.astype(np.float64))
    ll = np.where(np.isfinite(ll), ll, -np.inf).reshape(n_series, n_pref, n_pref)
    ll = np.where(np.triu(np.ones((n_pref, n_pref), bool)), ll, -np.inf)
    pick = (np.argmax(ll, axis=1) + n_pref * np.arange(n_series)[:, None]).ravel()
    return phi[pick], theta[pick], ll.max(axis=1).ravel()


def _axis_offsets(c, step):
    """Two stencil offsets (in units of ``step``) along one axis: ``+1, -1`` inside,
    ``-1, -2`` at the upper bound and ``+1, +2`` at the lower bound."""
    up = c + step > BOUND
    down = c - step < -BOUND
    o1 = np.where(up, -1.0, 1.0)
    o2 = np.where(up, -2.0, np.where(down, 2.0, -1.0))
    return o1, o2


def _quadratic_step(f, off_u, off_v, c_phi, c_th, step):
    """Maximiser of the quadratic through six stencil values, within the bounds.

    Fits ``f = a + b u + c v + d u^2 + e v^2 + g u v`` exactly, then takes the
    Newton point; if that leaves the box, the coordinate is held at the bound and
    the other one is optimised along it. Returns offsets in units of ``step``
    (zero where the model is not concave).
    """
    finite = np.all(np.isfinite(f), axis=1)
    f = np.where(finite[:, None], f, 0.0)
    f = f - f[:, :1]
    u1, u2, v1, v2 = off_u[:, 1], off_u[:, 2], off_v[:, 3], off_v[:, 4]
    d = (f[:, 1] / u1 - f[:, 2] / u2) / (u1 - u2)
    e = (f[:, 3] / v1 - f[:, 4] / v2) / (v1 - v2)
    b, c = f[:, 1] / u1 - d * u1, f[:, 3] / v1 - e * v1
    g = (f[:, 5] - f[:, 1] - f[:, 3]) / (u1 * v1)
    det = 4 * d * e - g * g
    concave = finite & (d < 0) & (e < 0) & (det > 0)
    safe = np.where(concave, det, 1.0)
    u = np.where(concave, (-2 * e * b + g * c) / safe, 0.0)
    v = np.where(concave, (-2 * d * c + g * b) / safe, 0.0)
    u_lo, u_hi = (-BOUND - c_phi) / step, (BOUND - c_phi) / step
    v_lo, v_hi = (-BOUND - c_th) / step, (BOUND - c_th) / step
    out_u = (u < u_lo) | (u > u_hi)
    out_v = (v < v_lo) | (v > v_hi)
    # Hold theta at its bound and optimise phi along it, or the other way round.
    v_b = np.clip(v, v_lo, v_hi)
    u_along = np.where(d < 0, -(b + g * v_b) / np.where(d < 0, 2 * d, 1.0), 0.0)
    u_b = np.clip(u, u_lo, u_hi)
    v_along = np.where(e < 0, -(c + g * u_b) / np.where(e < 0, 2 * e, 1.0), 0.0)
    u = np.where(out_v & ~out_u, u_along, np.where(out_u & ~out_v, u_b, u))
    v = np.where(out_v & ~out_u, v_b, np.where(out_u & ~out_v, v_along, v))
    u = np.clip(u, np.maximum(u_lo, -4.0), np.minimum(u_hi, 4.0))
    v = np.clip(v, np.maximum(v_lo, -4.0), np.minimum(v_hi, 4.0))
    return np.where(concave, u, 0.0), np.where(concave, v, 0.0)


def _scan_prefixes(w, lane_series, phi, theta, prefixes):
    """Like ``_scan`` but records the running sums at every prefix in ``prefixes``.

    Returns four ``(lanes, P)`` arrays ``saa, sab, sbb, slr``.
    """
    n_lanes = phi.shape[0]
    columns = np.ascontiguousarray(w.T)
    th2 = theta * theta
    r = (1.0 + 2.0 * phi * theta + th2) / (1.0 - phi * phi)
    ha = np.zeros(n_lanes)
    hb = np.zeros(n_lanes)
    acc = np.zeros((4, n_lanes))
    out = np.zeros((4, prefixes.shape[0], n_lanes))
    slot = {int(p): j for j, p in enumerate(prefixes)}
    for t in range(int(prefixes.max())):
        wt = columns[t].take(lane_series)
        inv_r = 1.0 / r
        va = wt - ha
        vb = 1.0 - hb
        tva = va * inv_r
        tvb = vb * inv_r
        acc[0] += va * tva
        acc[1] += vb * tva
        acc[2] += vb * tvb
        acc[3] += np.log(r)
        ha = phi * wt + theta * tva
        hb = phi + theta * tvb
        r = 1.0 + th2 - th2 * inv_r
        j = slot.get(t + 1)
        if j is not None:
            out[:, j] = acc
    out = out.transpose(0, 2, 1)
    return out[0], out[1], out[2], out[3]


def evaluate(w, mu, phi, theta):
    """Likelihood pieces of given parameters, one set per series.

    Returns a dict of ``(S,)`` arrays: ``sigma2, loglik, rss, h_next`` plus the
    per-step arrays ``fitted`` (``mu + h_t``) and ``resid`` (``v_t``), shape ``(S, m)``.
    """
    w = np.asarray(w, dtype=np.float64)
    n_series, m = w.shape
    mu = np.broadcast_to(np.asarray(mu, dtype=np.float64), (n_series,)).copy()
    phi = np.broadcast_to(np.asarray(phi, dtype=np.float64), (n_series,)).copy()
    theta = np.broadcast_to(np.asarray(theta, dtype=np.float64), (n_series,)).copy()
    th2 = theta * theta
    r = (1.0 + 2.0 * phi * theta + th2) / (1.0 - phi * phi)
    h = np.zeros(n_series)
    fitted = np.empty((n_series, m))
    resid = np.empty((n_series, m))
    s_vr = np.zeros(n_series)
    s_lr = np.zeros(n_series)
    rss = np.zeros(n_series)
    for t in range(m):
        z = w[:, t] - mu
        v = z - h
        fitted[:, t] = mu + h
        resid[:, t] = v
        s_vr += v * v / r
        s_lr += np.log(r)
        rss += v * v
        h = phi * z + theta * v / r
        r = 1.0 + th2 - th2 / r
    sigma2 = s_vr / m
    with np.errstate(divide="ignore"):
        loglik = -(m / 2.0) * (LOG_2PI + np.log(sigma2) + 1.0) - 0.5 * s_lr
    return {"sigma2": sigma2, "loglik": loglik, "rss": rss, "h_next": h, "fitted": fitted, "resid": resid}


def fixed_origins(w, mu, phi, theta, prefixes):
    """One-step predictions ``mu + h`` after each prefix, at fixed parameters.

    Returns an ``(S, P)`` array of predicted differences.
    """
    w = np.asarray(w, dtype=np.float64)
    n_series = w.shape[0]
    prefixes = np.asarray(prefixes, dtype=np.int64)
    n_pref = prefixes.shape[0]
    lanes = n_series * n_pref
    _, _, _, _, ha, hb = _scan(
        w,
        np.repeat(np.arange(n_series), n_pref),
        np.full(lanes, float(phi)),
        np.full(lanes, float(theta)),
        np.tile(prefixes, n_series),
    )
    return (float(mu) + ha - float(mu) * hb).reshape(n_series, n_pref)
