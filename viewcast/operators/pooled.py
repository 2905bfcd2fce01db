"""One forecasting model for all pages: a linear regression on each page's recent past.

The model predicts ``ln(x + 1)`` of a day from the same page's earlier days. Tasks add up
the products of the features over their pages, so that only one small matrix reaches the
driver, whatever the number of pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAGS = 14
MEANS = (7, 28)
MEDIANS = (7, 21)
#: Days before the first one that has all features.
WARM_UP = 28
RIDGE = 1e-3
#: Series whose features a task holds at a time: about 35 MB for 18 months.
SERIES_AT_ONCE = 512


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in pieces of at most ``SERIES_AT_ONCE`` series."""
    for batch in batches:
        for start in range(0, len(batch), SERIES_AT_ONCE):
            yield batch.iloc[start : start + SERIES_AT_ONCE]


def features(y: np.ndarray, first: int) -> np.ndarray:
    """Features of days ``first`` to the last of each series, from the days before: (series, days, features)."""
    last = y.shape[1]
    columns = [np.ones((len(y), last - first))]
    columns += [y[:, first - k : last - k] for k in range(1, LAGS + 1)]
    for reduce, widths in ((np.mean, MEANS), (np.median, MEDIANS)):
        for width in widths:
            before = np.lib.stride_tricks.sliding_window_view(y[:, first - width : last - 1], width, axis=1)
            columns.append(reduce(before, axis=2))
    return np.stack(columns, axis=2)


def _log_matrix(values: pd.Series) -> np.ndarray:
    return np.log1p(np.stack(values.to_numpy()).astype(float))


def fit(series: DataFrame, train_days: int) -> np.ndarray:
    """Coefficients fitted on the first ``train_days`` days of all series; zeros without any series.

    ``series`` has ``values``, arrays of one length with a number of at least 0 for every day.
    """

    def products(batches):
        total = 0
        for batch in _parts(batches):
            y = _log_matrix(batch["values"].str[:train_days])
            x = features(y, WARM_UP)
            rows = np.concatenate((x, y[:, WARM_UP:, None]), axis=2).reshape(-1, x.shape[2] + 1)
            total = total + rows.T @ rows
        if not np.isscalar(total):
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    size = 1 + LAGS + len(MEANS) + len(MEDIANS)
    sums = series.select("values").mapInPandas(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1) ** 2)
    for cell, value in sums.collect():
        total[cell] = value
    total = total.reshape(size + 1, size + 1)
    return np.linalg.solve(total[:size, :size] + RIDGE * np.eye(size), total[:size, size])


def forecast(series: DataFrame, coefficients: np.ndarray, first: int, key: str = "page") -> DataFrame:
    """One-step forecasts of day ``first`` and all later ones: ``key, t, actual, previous, forecast``."""

    def run(batches):
        for batch in _parts(batches):
            values = np.stack(batch["values"].to_numpy()).astype(float)
            days = np.arange(first, values.shape[1], dtype=np.int32)
            expected = np.expm1(features(np.log1p(values), first) @ coefficients)
            yield pd.DataFrame(
                {
                    key: np.repeat(batch[key].to_numpy(), len(days)),
                    "t": np.tile(days, len(batch)),
                    "actual": values[:, first:].ravel(),
                    "previous": values[:, first - 1 : -1].ravel(),
                    "forecast": np.maximum(expected, 0).ravel(),
                }
            )

    return series.select(key, "values").mapInPandas(run, f"{key} string, t int, actual double, previous double, forecast double")
