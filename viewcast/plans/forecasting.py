"""ARIMA(1,1,1)-with-drift fits, forecasts and walk-forward backtests.

Language-level plans model the log of each language's daily mean views; page-level
plans model ``ln(x + 1)`` of every page at once, hash-partitioned by page so the
fits spread over all executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.functions.language import MODELLED_LANGUAGES
from viewcast.operators import modeling as M
from viewcast.operators import orders
from viewcast.operators.series import language_long, language_series, long_to_arrays, page_series
from viewcast.plans.common import output_dir, page_tasks, wide_views
from viewcast.plans.diagnostics import stationarity_report_frame
from viewcast.plans.segments import LANGUAGE_SERIES_SQL
from viewcast.session import default_partitions, materialize
from viewcast.sources.wide import day_at, day_columns

K = ["language"]
P = ["page"]
FIXED_PARAMS = (0.001, 0.5, 0.3)
TEST_SIZE = 100


def _days(spark, data_dir):
    return day_columns(wide_views(spark, data_dir))


def _next_day(days) -> dt.date:
    return days[-1][1] + dt.timedelta(days=1)


def _language_arrays(spark, data_dir, languages=None):
    return language_series(wide_views(spark, data_dir), languages)


def _page_arrays(spark, data_dir):
    return page_series(wide_views(spark, data_dir))


# ------------------------------------------------------------- language models


def _language_fit(spark, data_dir):
    return M.arima_fit(_language_arrays(spark, data_dir), K)


def arima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood ARIMA(1,1,1) with drift on each language's log daily means."""
    return _language_fit(spark, data_dir).select("language", "mu", "phi", "theta", "sigma2", "loglik", "nobs", "status")


def arima_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample one-step predictions and residuals of the differenced log series."""
    days = _days(spark, data_dir)
    fitted = M.arima_fitted(_language_arrays(spark, data_dir), K)
    return fitted.select(
        "language", day_at(days, F.col("t")).alias("day"), "t", "mu", "phi", "theta", "w", "fitted", "resid"
    )


def arima_rss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual sum of squares of each language's fitted model."""
    fitted = M.arima_fitted(_language_arrays(spark, data_dir), K)
    return fitted.groupBy("language").agg(
        F.max("mu").alias("mu"),
        F.max("phi").alias("phi"),
        F.max("theta").alias("theta"),
        F.sum(F.col("resid") * F.col("resid")).alias("rss"),
    )


def arima_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table and fit criteria of each language's model."""
    return M.arima_summary(_language_arrays(spark, data_dir), K)


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale forecast of the day after the export ends."""
    days = _days(spark, data_dir)
    fit = _language_fit(spark, data_dir).filter(F.col("status") != "invalid_input")
    return fit.select("language", F.lit(_next_day(days)).alias("day"), "mu", "phi", "theta", "forecast_log")


def exp_transform(spark: SparkSession, data_dir: str, offset: float = 0.0) -> DataFrame:
    """The next-day forecast returned to the view scale, without bias correction."""
    fc = arima_forecast(spark, data_dir)
    return fc.select("language", "day", "forecast_log", (F.exp("forecast_log") - F.lit(offset)).alias("forecast_views"))


def arima_fixed_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood, variance, RSS and next-day forecast at fixed parameters."""
    ev = M.arima_evaluate(_language_arrays(spark, data_dir), K, FIXED_PARAMS)
    return ev.select(
        "language", "sigma2", "loglik", "rss", "forecast_log", F.exp("forecast_log").alias("forecast_views"), "status"
    )


# The innovations recursion at fixed (mu, phi, theta) = (0.001, 0.5, 0.3), one step
# per day, as a recursive query: h_(t+1) = phi z_t + theta v_t / r_t with z = w - mu.
FIXED_RECURSION_SQL = f"""WITH RECURSIVE {LANGUAGE_SERIES_SQL},
positive AS (SELECT language FROM series GROUP BY language HAVING min(x) > 0),
lg AS (SELECT language, t, x, ln(x) AS y FROM series WHERE language IN (SELECT language FROM positive)),
wd AS (SELECT * FROM (SELECT language, t, x, y, y - lag(y) OVER (PARTITION BY language ORDER BY t) AS w FROM lg) WHERE t >= 1),
rec AS (
  SELECT language, t, w - 0.001 AS z, w - 0.001 AS v, (1 + 2 * 0.5 * 0.3 + 0.09) / (1 - 0.25) AS r,
         (w - 0.001) * (w - 0.001) / ((1 + 2 * 0.5 * 0.3 + 0.09) / (1 - 0.25)) AS svr,
         ln((1 + 2 * 0.5 * 0.3 + 0.09) / (1 - 0.25)) AS slr, (w - 0.001) * (w - 0.001) AS rss
  FROM wd WHERE t = 1
  UNION ALL
  SELECT n.language, n.t, n.w - 0.001,
         (n.w - 0.001) - (0.5 * c.z + 0.3 * c.v / c.r),
         1 + 0.09 - 0.09 / c.r,
         c.svr + power((n.w - 0.001) - (0.5 * c.z + 0.3 * c.v / c.r), 2) / (1 + 0.09 - 0.09 / c.r),
         c.slr + ln(1 + 0.09 - 0.09 / c.r),
         c.rss + power((n.w - 0.001) - (0.5 * c.z + 0.3 * c.v / c.r), 2)
  FROM rec c JOIN wd n ON n.language = c.language AND n.t = c.t + 1),
steps AS (SELECT r.*, 0.5 * r.z + 0.3 * r.v / r.r AS h_next, d.y FROM rec r JOIN wd d USING (language, t))"""

ARIMA_FIXED_PARAMS_SQL = FIXED_RECURSION_SQL + """,
last AS (SELECT * FROM steps WHERE (language, t) IN (SELECT (language, max(t)) FROM steps GROUP BY language)),
scored AS (SELECT language, svr / t AS sigma2, -(t / 2.0) * (ln(2 * pi() * svr / t) + 1) - 0.5 * slr AS loglik,
                  rss, y + 0.001 + h_next AS forecast_log FROM last)
SELECT s.language, sigma2, loglik, rss, forecast_log, exp(forecast_log) AS forecast_views,
       CASE WHEN sigma2 IS NULL THEN 'invalid_input' ELSE 'ok' END AS status
FROM (SELECT DISTINCT language FROM series) s LEFT JOIN scored USING (language)"""

WALK_FORWARD_FIXED_PARAMS_SQL = FIXED_RECURSION_SQL + """,
fc AS (SELECT language, t + 1 AS t, exp(y + 0.001 + h_next) AS forecast FROM steps),
last AS (SELECT language, max(t) AS last_t FROM series GROUP BY language)
SELECT s.language, s.day, s.t, s.x AS actual, f.forecast,
       CASE WHEN s.x <> 0 THEN 100 * abs(f.forecast - s.x) / s.x END AS ape, 'ok' AS status
FROM series s JOIN fc f USING (language, t) JOIN last l USING (language)
WHERE s.t > l.last_t - 100"""


def _language_backtest(spark, data_dir, params=None, languages=None, require_positive=True):
    days = _days(spark, data_dir)
    bt = M.walk_forward(
        _language_arrays(spark, data_dir, languages),
        K,
        TEST_SIZE,
        params=params,
        require_positive=require_positive,
        partitions=default_partitions(spark),
    )
    return bt.select("language", day_at(days, F.col("t")).alias("day"), "t", "actual", "forecast", "ape", "status")


def walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on all earlier days and forecast each of the last 100 days."""
    return _language_backtest(spark, data_dir)


def walk_forward_fixed_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same backtest at fixed parameters, without refitting."""
    return _language_backtest(spark, data_dir, params=FIXED_PARAMS)


def mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute percentage error of each language's backtest."""
    return M.mape(_language_backtest(spark, data_dir), K)


def mape_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test day's error beside its language's mean error."""
    bt = _language_backtest(spark, data_dir)
    return bt.select("language", "day", "t", "ape", F.avg("ape").over(Window.partitionBy(*K)).alias("mape"))


def forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forecasts aligned with the actual daily means over the full history."""
    series = materialize(language_long(wide_views(spark, data_dir), value="actual"))
    arrays = long_to_arrays(series, K, "actual")
    bt = M.walk_forward(arrays, K, TEST_SIZE, partitions=default_partitions(spark))
    return M.forecast_overlay(series, bt, K, TEST_SIZE)


def compare_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE and accuracy (100 - MAPE, not clamped) of all languages side by side."""
    m = M.mape(_language_backtest(spark, data_dir), K)
    return m.select("language", "mape", (F.lit(100.0) - F.col("mape")).alias("accuracy"), "n_scored", "n_failed")


def language_forecast_accuracy(spark: SparkSession, data_dir: str, languages=("en", "es", "zh")) -> DataFrame:
    """End to end for English, Spanish and Chinese: daily means, 100-day
    walk-forward backtests with a refit per day, mean error and accuracy.

    Every language with rows is scored; a test day whose history holds a day with
    no views cannot be fitted on the log scale and counts as failed.
    """
    m = M.mape(_language_backtest(spark, data_dir, languages=list(languages), require_positive=False), K)
    return m.select("language", "mape", (F.lit(100.0) - F.col("mape")).alias("accuracy"), "n_scored", "n_failed")


def language_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per language: stationarity verdicts, full-sample fit, next-day
    forecast and backtest accuracy, all from one materialised series build."""
    series = materialize(_language_arrays(spark, data_dir))
    rep = stationarity_report_frame(series, K)
    raw = rep.filter(F.col("transform") == "raw").select("language", F.col("stationary").alias("raw_stationary"))
    ld = rep.filter(F.col("transform") == "log_diff").select(
        "language", F.col("stationary").alias("log_diff_stationary")
    )
    fit = M.arima_fit(series, K).select(
        "language",
        "loglik",
        "phi",
        "theta",
        F.exp("forecast_log").alias("forecast_views"),
    )
    acc = M.mape(M.walk_forward(series, K, TEST_SIZE, partitions=default_partitions(spark)), K).select(
        "language", "mape", (F.lit(100.0) - F.col("mape")).alias("accuracy")
    )
    base = series.select("language")
    return (
        base.join(raw, K, "left")
        .join(ld, K, "left")
        .join(fit, K, "left")
        .join(acc, K, "left")
        .select(
            "language",
            "raw_stationary",
            "log_diff_stationary",
            "loglik",
            "phi",
            "theta",
            "forecast_views",
            "mape",
            "accuracy",
        )
    )


def arima_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood and information criterion of ARMA orders up to (2, 2) for each language's log differences.

    Every series is a task of its own.
    """
    series = _language_arrays(spark, data_dir).repartition(len(MODELLED_LANGUAGES))
    return orders.select_order(orders.order_likelihoods(series, K), K).select("language", "p", "q", "loglik", "aic", "selected")


# ------------------------------------------------------------- page models


def _page_fit(spark, data_dir):
    return M.arima_fit(_page_arrays(spark, data_dir), P, log_offset=1.0, partitions=page_tasks(wide_views(spark, data_dir)))


def page_arima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(1,1,1) with drift on every page's ``ln(x + 1)`` series at once."""
    return _page_fit(spark, data_dir).select("page", "mu", "phi", "theta", "sigma2", "loglik", "nobs", "status")


def page_next_day_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's forecast of the day after the export, from its own model."""
    days = _days(spark, data_dir)
    fit = _page_fit(spark, data_dir)
    return fit.select(
        "page",
        F.lit(_next_day(days)).alias("day"),
        (F.exp("forecast_log") - F.lit(1.0)).alias("forecast_views"),
        "status",
    )


def page_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one forecast row per page as a Parquet table and returns it."""
    path = output_dir(spark, "page_next_day_forecast", data_dir)
    page_next_day_forecasts(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def page_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward backtest of every page's own model, scored per page in the
    task that makes the forecasts."""
    scores = M.walk_forward_scores(
        _page_arrays(spark, data_dir),
        P,
        TEST_SIZE,
        log_offset=1.0,
        require_positive=False,
        partitions=page_tasks(wide_views(spark, data_dir)),
    )
    return scores.select("page", "n_scored", "n_failed", "mape")


def page_backtest_at_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the per-page backtest scores as a Parquet table and returns it."""
    path = output_dir(spark, "page_backtest_at_scale", data_dir)
    page_backtest_scores(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def page_arima_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table (estimate, standard error, z, p-value, 95% interval) and
    fit criteria of every page's model at once, to screen pages whose drift or
    dynamics are significant."""
    return M.arima_summary(_page_arrays(spark, data_dir), P, log_offset=1.0, partitions=page_tasks(wide_views(spark, data_dir)))
