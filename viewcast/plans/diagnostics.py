"""Stationarity tests and correlograms per language and per page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.operators import modeling as M
from viewcast.operators.series import language_series, page_series
from viewcast.plans.common import page_tasks, wide_views
from viewcast.plans.segments import LANGUAGE_SERIES_SQL

K = ["language"]
P = ["page"]


def _language_arrays(spark, data_dir, languages=None):
    return language_series(wide_views(spark, data_dir), languages)


def _page_arrays(spark, data_dir):
    return page_series(wide_views(spark, data_dir))


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF test with the lag chosen by AIC on each language's daily means."""
    adf = M.adf_test(_language_arrays(spark, data_dir), K)
    return adf.select("language", "statistic", "p_value", "used_lag", "nobs", "status")


def dickey_fuller_lag0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dickey-Fuller test without lagged differences."""
    adf = M.adf_test(_language_arrays(spark, data_dir), K, fixed_lag=0)
    return adf.select("language", "statistic", "p_value", "used_lag", "nobs", "status")


def adf_critical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """1%, 5% and 10% critical values for each language's test sample size."""
    adf = M.adf_test(_language_arrays(spark, data_dir), K).filter(F.col("status") == "ok")
    return M.critical_values(adf).select("language", "nobs", "crit_1pct", "crit_5pct", "crit_10pct")


def stationarity_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary when the statistic is at or below the 1% critical value."""
    adf = M.verdict(M.critical_values(M.adf_test(_language_arrays(spark, data_dir), K)))
    return adf.select("language", "statistic", "crit_1pct", "stationary", "p_value", "p_below_05")


def stationarity_report_frame(series: DataFrame, keys: list[str], log_offset: float = 0.0, partitions=None) -> DataFrame:
    """Tests each series and its log difference; one row per key and transform."""
    adf = M.adf_test(series, keys, transforms=("raw", "log_diff"), log_offset=log_offset, partitions=partitions)
    rep = M.verdict(M.critical_values(adf))
    return rep.select(
        *keys,
        "transform",
        "statistic",
        "p_value",
        "used_lag",
        "nobs",
        "crit_1pct",
        "crit_5pct",
        "crit_10pct",
        "stationary",
        "status",
    )


def stationarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: ADF on the daily means and on their log difference, with verdicts."""
    return stationarity_report_frame(_language_arrays(spark, data_dir), K)


def page_stationarity_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF test and 1% verdict for every page at once, spread over the cluster."""
    adf = M.adf_test(_page_arrays(spark, data_dir), P, partitions=page_tasks(wide_views(spark, data_dir)))
    rep = M.verdict(M.critical_values(adf))
    return rep.select("page", "statistic", "p_value", "used_lag", "nobs", "crit_1pct", "stationary", "status")


def _language_correlogram(spark, data_dir):
    return M.correlogram_of(_language_arrays(spark, data_dir), K, nlags=30)


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of each language's log-differenced means, lags 0..30."""
    return _language_correlogram(spark, data_dir).select("language", "lag", "acf")


ACF_SQL = f"""WITH {LANGUAGE_SERIES_SQL},
positive AS (SELECT language FROM series GROUP BY language HAVING min(x) > 0),
lg AS (SELECT language, t, ln(x) AS y FROM series WHERE language IN (SELECT language FROM positive)),
wd AS (SELECT * FROM (SELECT language, t, y - lag(y) OVER (PARTITION BY language ORDER BY t) AS w FROM lg) WHERE t >= 1),
varying AS (SELECT language FROM wd GROUP BY language HAVING max(w) > min(w)),
u AS (SELECT language, t, w - avg(w) OVER (PARTITION BY language) AS u FROM wd WHERE language IN (SELECT language FROM varying)),
lags AS (SELECT unnest(range(0, 31)) AS lag),
s AS (SELECT a.language, l.lag, sum(a.u * b.u) AS s
      FROM u a CROSS JOIN lags l JOIN u b ON b.language = a.language AND b.t = a.t + l.lag GROUP BY ALL)
SELECT s.language, s.lag::INTEGER AS lag, s.s / z.s AS acf
FROM s JOIN s z ON z.language = s.language AND z.lag = 0"""


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation (adjusted Yule-Walker), lags 0..30."""
    return _language_correlogram(spark, data_dir).select("language", "lag", "pacf")


def language_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF and PACF side by side per language and lag."""
    return _language_correlogram(spark, data_dir).select("language", "lag", "acf", "pacf")


def page_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF and PACF of every page's ``ln(x + 1)`` differences, lags 0..30."""
    corr = M.correlogram_of(_page_arrays(spark, data_dir), P, nlags=30, log_offset=1.0, partitions=page_tasks(wide_views(spark, data_dir)))
    return corr.select("page", "lag", "acf", "pacf")

