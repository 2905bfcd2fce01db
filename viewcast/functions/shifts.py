"""Lasting changes of a series' level: the cheapest cutting into segments of constant mean."""

from __future__ import annotations

import numpy as np


def best_cuts(y: np.ndarray, least: int, penalty: float) -> list[np.ndarray]:
    """Positions at which each series is cut: the first values of all segments but the first.

    A cutting costs the squared distances of all values from their segment's mean, plus ``penalty`` for each cut. Every segment has
    at least ``least`` values. ``y`` is ``(series, values)``; series end at their first NaN. The cheapest cutting of every beginning of a
    series follows from those of the shorter beginnings, so one pass over the values finds it for all series together.
    """
    known = ~np.isnan(y)
    count = known.sum(axis=1)
    away = np.where(known, y, 0.0) - np.where(known, y, 0.0).sum(axis=1, keepdims=True) / np.maximum(count, 1)[:, None]
    away = np.where(known, away, 0.0)
    start = np.zeros((len(y), 1))
    sums = np.hstack((start, np.cumsum(away, axis=1)))
    squares = np.hstack((start, np.cumsum(away**2, axis=1)))
    cost = np.full(sums.shape, np.inf)
    cost[:, 0] = -penalty
    origin = np.zeros(sums.shape, np.int64)
    for end in range(least, int(count.max(initial=0)) + 1):
        last = end - least + 1
        size = end - np.arange(last)
        found = cost[:, :last] - squares[:, :last] - (sums[:, end : end + 1] - sums[:, :last]) ** 2 / size
        origin[:, end] = found.argmin(axis=1)
        cost[:, end] = found[np.arange(len(y)), origin[:, end]] + squares[:, end] + penalty
    cuts = []
    for own, end in zip(origin, count.tolist()):
        found = []
        while end >= 2 * least and (end := int(own[end])):
            found.append(end)
        cuts.append(np.array(found[::-1], np.int64))
    return cuts
