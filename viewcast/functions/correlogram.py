"""Sample autocorrelation and partial autocorrelation over many series (NumPy).

With ``u = w - mean(w)`` and ``S_k = sum_t u_t u_(t+k)``:

* ``acf_k = S_k / S_0`` (not the correlation of two re-centred slices);
* ``pacf_k`` is the last coefficient of the order-``k`` Yule-Walker system on the
  adjusted autocovariances ``g_k = S_k / (m - k)``, solved by the Durbin-Levinson
  recursion (Durbin, 1960); ``pacf_0 = 1``.
"""

from __future__ import annotations

import numpy as np


def lag_sums(w, nlags):
    """``S_k`` for ``k = 0..nlags`` for each row of ``w`` (``(B, m)``)."""
    u = w - w.mean(axis=1, keepdims=True)
    m = w.shape[1]
    return np.stack([np.einsum("bi,bi->b", u[:, : m - k], u[:, k:]) for k in range(nlags + 1)], axis=1)


def acf(w, nlags=30):
    s = lag_sums(np.asarray(w, dtype=np.float64), nlags)
    with np.errstate(divide="ignore", invalid="ignore"):
        return s / s[:, :1]


def pacf(w, nlags=30):
    w = np.asarray(w, dtype=np.float64)
    m = w.shape[1]
    s = lag_sums(w, nlags)
    g = s / (m - np.arange(nlags + 1))[None, :]
    batch = w.shape[0]
    out = np.ones((batch, nlags + 1))
    phi = np.zeros((batch, nlags + 1))
    with np.errstate(divide="ignore", invalid="ignore"):
        v = g[:, 0].copy()
        for k in range(1, nlags + 1):
            num = g[:, k] - np.einsum("bj,bj->b", phi[:, 1:k], g[:, k - 1 : 0 : -1])
            a = num / v
            new = phi.copy()
            new[:, k] = a
            new[:, 1:k] = phi[:, 1:k] - a[:, None] * phi[:, k - 1 : 0 : -1]
            phi = new
            v = v * (1.0 - a * a)
            out[:, k] = a
    return out
