"""Exponential smoothing with a level and seven weekdays, for many series at once.

Series are logs of daily views, one row each, with NaN on unknown days, which change nothing. A day far from its
prediction moves the model only as far as a usual error allows, so that a spike does not raise the days after it.
"""

from __future__ import annotations

import numpy as np

#: Least shares of an error that go to the level, and of the rest to the weekday. Shares are larger while a series is young:
#: those of a mean over its known days, and over its known weeks after ``WEEKS_BEFORE`` weeks without a rhythm.
LEVEL_RATE = 0.07
WEEKDAY_RATE = 0.03
WEEKS_BEFORE = 4
#: Errors count up to so many times the usual one, which is itself smoothed, from its first value, and never below the least.
ERROR_LIMIT = 2.0
ERROR_RATE = 0.03
FIRST_ERROR, LEAST_ERROR = 0.5, 0.02


def predictions(y: np.ndarray, horizon: int = 1, every: int = 1, first: int = 0) -> np.ndarray:
    """Predictions of each day from the days before its block.

    Blocks of ``horizon`` days begin on day ``first`` and every ``every`` days after it. Returns ``(series, blocks, horizon)``;
    NaN as long as a series has no known day.
    """
    count, days = y.shape
    level, weekdays = np.full(count, np.nan), np.zeros((7, count))
    usual, known_days = np.full(count, FIRST_ERROR), np.zeros(count)
    out = []
    for t in range(days):
        if t >= first and (t - first) % every == 0 and t + horizon <= days:
            out.append(level + weekdays[(t + np.arange(horizon)) % 7])
        now = y[:, t]
        known = ~np.isnan(now)
        level = np.where(known & np.isnan(level), now, level)
        known_days += known
        error = np.where(known, now - level - weekdays[t % 7], 0.0)
        error = np.clip(error, -ERROR_LIMIT * usual, ERROR_LIMIT * usual)
        usual = np.where(known, np.maximum(usual + ERROR_RATE * (1.25 * np.abs(error) - usual), LEAST_ERROR), usual)
        rate = np.maximum(LEVEL_RATE, 1 / np.maximum(known_days, 1))
        level = level + rate * error
        weekdays[t % 7] += np.maximum(WEEKDAY_RATE, 1 / (WEEKS_BEFORE + known_days / 7)) * (1 - rate) * error
        middle = weekdays.mean(axis=0)
        weekdays -= middle
        level = level + middle
    return np.array(out).transpose(2, 0, 1) if out else np.zeros((count, 0, horizon))


def completed(y: np.ndarray) -> np.ndarray:
    """The series with an estimate for every unknown day: the mean of its predictions from both sides.

    Where one side has no known day, the other counts alone; a series without any stays unknown.
    """
    ahead = predictions(y)[:, :, 0]
    back = predictions(y[:, ::-1])[:, ::-1, 0]
    both = np.where(np.isnan(back), ahead, np.where(np.isnan(ahead), back, (ahead + back) / 2))
    return np.where(np.isnan(y), both, y)
