"""Window transforms of the language and page daily series.

All windows share one partitioning (the series key) and one ordering (``t``), so
each plan has a single exchange and sort in front of its window operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.operators import windows as W
from viewcast.operators.series import array_sql, explode_series, page_series, series_arrays
from viewcast.plans.common import wide_views
from viewcast.plans.segments import LANGUAGE_SERIES_SQL, PAGE_SERIES_SQL, language_daily_series
from viewcast.sources.wide import day_at, day_columns

K = ["language"]


def _lang(spark, data_dir):
    return language_daily_series(spark, data_dir)


def index_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language series' days numbered from 0."""
    return _lang(spark, data_dir).select("language", "day", "t")


INDEX_DAYS_SQL = f"WITH {LANGUAGE_SERIES_SQL} SELECT language, day, t FROM series"


def rolling_mean(spark: SparkSession, data_dir: str, window: int = 22) -> DataFrame:
    """Trailing 22-day mean; NULL while the window is incomplete."""
    s = _lang(spark, data_dir)
    return s.select("language", "day", "t", W.rolling_mean("mean_views", K, window).alias("rolling_mean"))


ROLLING_MEAN_SQL = f"""WITH {LANGUAGE_SERIES_SQL}
SELECT language, day, t,
  CASE WHEN t >= 21 THEN avg(x) OVER (PARTITION BY language ORDER BY t ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) END AS rolling_mean
FROM series"""


def rolling_std(spark: SparkSession, data_dir: str, window: int = 12) -> DataFrame:
    """Trailing 12-day sample standard deviation; NULL while incomplete."""
    s = _lang(spark, data_dir)
    return s.select("language", "day", "t", W.rolling_std("mean_views", K, window).alias("rolling_std"))


ROLLING_STD_SQL = f"""WITH {LANGUAGE_SERIES_SQL}
SELECT language, day, t,
  CASE WHEN t >= 11 THEN stddev_samp(x) OVER (PARTITION BY language ORDER BY t ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS rolling_std
FROM series"""


def language_rolling_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean with its trailing 22-day mean and 12-day deviation, per language."""
    s = _lang(spark, data_dir)
    return s.select(
        "language",
        "day",
        "t",
        "mean_views",
        W.rolling_mean("mean_views", K, 22).alias("rolling_mean"),
        W.rolling_std("mean_views", K, 12).alias("rolling_std"),
    )


LANGUAGE_ROLLING_BANDS_SQL = f"""WITH {LANGUAGE_SERIES_SQL}
SELECT language, day, t, x AS mean_views,
  CASE WHEN t >= 21 THEN avg(x) OVER (PARTITION BY language ORDER BY t ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) END AS rolling_mean,
  CASE WHEN t >= 11 THEN stddev_samp(x) OVER (PARTITION BY language ORDER BY t ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS rolling_std
FROM series"""


def log_transform(spark: SparkSession, data_dir: str, offset: float = 0.0) -> DataFrame:
    """``ln(x + offset)``; NULL where undefined."""
    s = _lang(spark, data_dir)
    return s.select("language", "day", "t", W.log_of("mean_views", offset).alias("log_views"))


LOG_TRANSFORM_SQL = f"""WITH {LANGUAGE_SERIES_SQL}
SELECT language, day, t, CASE WHEN x > 0 THEN ln(x) END AS log_views FROM series"""


def difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change; NULL at ``t = 0``."""
    s = _lang(spark, data_dir)
    return s.select("language", "day", "t", W.difference("mean_views", K).alias("diff"))


DIFFERENCE_SQL = f"""WITH {LANGUAGE_SERIES_SQL}
SELECT language, day, t, x - lag(x) OVER (PARTITION BY language ORDER BY t) AS diff FROM series"""


def language_log_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ln(x_t) - ln(x_(t-1))``, the series the models work on."""
    s = _lang(spark, data_dir)
    return s.select("language", "day", "t", W.log_difference("mean_views", K).alias("log_diff"))


LOG_DIFF_CTE = """, lg AS (SELECT language, day, t, CASE WHEN x > 0 THEN ln(x) END AS y FROM series),
ld AS (SELECT language, day, t, y - lag(y) OVER (PARTITION BY language ORDER BY t) AS log_diff FROM lg)"""

LANGUAGE_LOG_DIFFERENCE_SQL = f"WITH {LANGUAGE_SERIES_SQL}{LOG_DIFF_CTE} SELECT * FROM ld"


def drop_undefined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-difference series without its undefined points; ``t`` unchanged."""
    return W.drop_undefined(language_log_difference(spark, data_dir), "log_diff")


DROP_UNDEFINED_SQL = f"WITH {LANGUAGE_SERIES_SQL}{LOG_DIFF_CTE} SELECT * FROM ld WHERE log_diff IS NOT NULL"


def holdout_split(spark: SparkSession, data_dir: str, test_size: int = 100) -> DataFrame:
    """``test`` for each series' last ``test_size`` days, ``train`` before."""
    s = _lang(spark, data_dir)
    return s.select("language", "day", "t", W.holdout_split(K, test_size).alias("split"))


HOLDOUT_SPLIT_SQL = f"""WITH {LANGUAGE_SERIES_SQL}
SELECT language, day, t,
  CASE WHEN row_number() OVER (PARTITION BY language ORDER BY t) > count(*) OVER (PARTITION BY language) - 100
       THEN 'test' ELSE 'train' END AS split
FROM series"""


def percentage_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the previous-day forecast of each language's daily mean."""
    s = _lang(spark, data_dir)
    prev = F.lag("mean_views").over(Window.partitionBy(*K).orderBy("t"))
    with_prev = s.select("language", "day", "t", F.col("mean_views").alias("actual"), prev.alias("forecast"))
    return with_prev.filter(F.col("t") >= 1).select(
        "language", "day", "t", "actual", "forecast", W.percentage_error("actual", "forecast").alias("ape")
    )


PERCENTAGE_ERROR_SQL = f"""WITH {LANGUAGE_SERIES_SQL},
p AS (SELECT language, day, t, x AS actual, lag(x) OVER (PARTITION BY language ORDER BY t) AS forecast FROM series)
SELECT language, day, t, actual, forecast,
  CASE WHEN actual <> 0 THEN 100 * abs(forecast - actual) / actual END AS ape
FROM p WHERE t >= 1"""


def naive_forecast_mape(spark: SparkSession, data_dir: str, test_size: int = 100) -> DataFrame:
    """Previous-day forecast scored over each language's last ``test_size`` days."""
    pe = percentage_error(spark, data_dir)
    last = F.max("t").over(Window.partitionBy(*K))
    scored = pe.withColumn("last_t", last).filter(F.col("t") > F.col("last_t") - test_size)
    return scored.groupBy("language").agg(F.avg("ape").alias("mape"), F.count("ape").alias("n_scored"))


NAIVE_FORECAST_MAPE_SQL = f"""WITH {LANGUAGE_SERIES_SQL},
p AS (SELECT language, t, x AS actual, lag(x) OVER (PARTITION BY language ORDER BY t) AS forecast,
             max(t) OVER (PARTITION BY language) AS last_t FROM series)
SELECT language, avg(CASE WHEN actual <> 0 THEN 100 * abs(forecast - actual) / actual END) AS mape,
       count(CASE WHEN actual <> 0 THEN 1 END) AS n_scored
FROM p WHERE t > last_t - 100 GROUP BY language"""


def page_series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screens every page's series for defects that block log-scale modelling.

    Computed on the per-page arrays with JVM higher-order functions: no unpivot.
    """
    wide = wide_views(spark, data_dir)
    days = day_columns(wide)
    present = {"present": F.expr(array_sql("count({c})", [c for c, _ in days]))}
    s = series_arrays(wide, ["page"], extra=present)
    n_days = len(days)
    null_days = F.size(F.filter("present", lambda c: c == 0))
    first_idx = F.array_position(F.transform("present", lambda c: c > 0), True)
    first = F.when(first_idx > 0, day_at(days, (first_idx - 1).cast("int")))
    status = (
        F.when(null_days == n_days, F.lit("no_data"))
        .when(F.array_max("values") == F.array_min("values"), F.lit("constant"))
        .when(F.array_contains("values", F.lit(0.0)), F.lit("has_zero"))
        .otherwise(F.lit("ok"))
    )
    return s.select("page", null_days.cast("int").alias("null_days"), first.alias("first_day"), status.alias("status"))


PAGE_SERIES_STATUS_SQL = f"""WITH {PAGE_SERIES_SQL}
SELECT page, count(*) FILTER (WHERE present = 0)::INTEGER AS null_days,
  min(day) FILTER (WHERE present > 0) AS first_day,
  CASE WHEN count(*) FILTER (WHERE present > 0) = 0 THEN 'no_data'
       WHEN max(x) = min(x) THEN 'constant'
       WHEN count(*) FILTER (WHERE x = 0) > 0 THEN 'has_zero' ELSE 'ok' END AS status
FROM pseries GROUP BY page"""


def page_rolling_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 22-day mean and 12-day deviation of every page's series.

    The long rows come out of the per-page aggregation already hash-partitioned by
    page, so the windows add a sort but no second exchange.
    """
    wide = wide_views(spark, data_dir)
    days = day_columns(wide)
    s = explode_series(page_series(wide), ["page"], days, "mean_views")
    return s.select(
        "page",
        "day",
        "t",
        "mean_views",
        W.rolling_mean("mean_views", ["page"], 22).alias("rolling_mean"),
        W.rolling_std("mean_views", ["page"], 12).alias("rolling_std"),
    )


PAGE_ROLLING_BANDS_SQL = f"""WITH {PAGE_SERIES_SQL}
SELECT page, day, t, x AS mean_views,
  CASE WHEN t >= 21 THEN avg(x) OVER (PARTITION BY page ORDER BY t ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) END AS rolling_mean,
  CASE WHEN t >= 11 THEN stddev_samp(x) OVER (PARTITION BY page ORDER BY t ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS rolling_std
FROM pseries"""
