"""Choice of the autoregressive and moving-average orders of a series by information criterion."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewcast.functions import arma
from viewcast.operators.modeling import _log_diffs, _nullable, _run

ORDER_FIELDS = [T.StructField("p", T.IntegerType()), T.StructField("q", T.IntegerType()), T.StructField("loglik", T.DoubleType())]


def order_likelihoods(series: DataFrame, keys: list[str], max_p: int = 2, max_q: int = 2, log_offset: float = 0.0, partitions: int | None = None) -> DataFrame:
    """Maximum log-likelihood of every ARMA(p, q) with a mean on the differences of ``ln(x + log_offset)``.

    One row per series and order: ``keys, p, q, loglik``, null for series that are constant or not positive. Larger orders
    also start from the maxima of smaller ones, so a further coefficient never lowers the likelihood.
    """

    def kernel(found: pd.DataFrame, values: np.ndarray) -> pd.DataFrame:
        _, w, ok = _log_diffs(values, log_offset)
        angles: dict[tuple[int, int], np.ndarray] = {}
        out = []
        for p in range(max_p + 1):
            for q in range(max_q + 1):
                loglik = np.full(len(w), np.nan)
                if ok.any():
                    known = [np.insert(angles[p - 1, q], p - 1, 0.0, axis=1)] if p else []
                    known += [np.insert(angles[p, q - 1], p + q - 1, 0.0, axis=1)] if q else []
                    loglik[ok], angles[p, q] = arma.fit(w[ok], p, q, known)
                out.append(found.assign(p=p, q=q, loglik=_nullable(loglik, ok)))
        return pd.concat(out, ignore_index=True)

    return _run(series, keys, partitions, ORDER_FIELDS, kernel)


def select_order(likelihoods: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``aic`` and ``selected``, true for the order with the lowest criterion of each series.

    The mean and the variance count as parameters too. Of equal orders the one with fewer coefficients is selected.
    """
    aic = -2 * F.col("loglik") + 2 * (F.col("p") + F.col("q") + 2)
    order = Window.partitionBy(*keys).orderBy(F.col("aic").asc_nulls_last(), F.col("p") + F.col("q"), "p")
    return likelihoods.withColumn("aic", aic).withColumn("selected", (F.row_number().over(order) == 1) & F.col("aic").isNotNull())
