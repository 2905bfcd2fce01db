"""Reports and forecasts for every page of the export: spikes, a shared model and forecasts over weeks."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewcast.operators import modeling, pooled, weekly
from viewcast.operators.related import BLOCK_ROWS, encode_steps, orders_needed, related_series
from viewcast.operators.series import PRESENT_ONLY, page_series, series_arrays
from viewcast.operators.shifts import level_shifts
from viewcast.plans.common import SQL_DAY, output_dir, page_tasks, wide_views, wide_views_next
from viewcast.session import materialize
from viewcast.sources.wide import day_at, day_columns

TEST_SIZE = 100
TEST_WEEKS = 14
#: Pages whose level shifts one task finds: about a minute of work.
SHIFT_PAGES_PER_TASK = 20_000
RELATED_PAGES = 10
LEAST_CORRELATION = 0.6
SPIKE_HISTORY = 22
SPIKE_VIEWS = 100
SPIKE_FACTOR = 5


def _median(values):
    """Median of the known values of an array column, NULL without any."""
    known = F.array_sort(F.filter(values, lambda v: v.isNotNull()))
    n = F.size(known)
    middle = lambda at: F.get(known, F.floor(at).cast("int"))
    return (middle((n - 1) / 2) + middle(n / 2)) / 2


def page_spike_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic spikes of every page, one row per run of consecutive spike days.

    A day is a spike when it has at least ``SPIKE_VIEWS`` views and more than
    ``SPIKE_FACTOR`` times the median of the ``SPIKE_HISTORY`` days before. The median is
    taken inside the page's array, so only spike days leave it.
    """
    wide = wide_views(spark, data_dir)
    days = day_columns(wide)

    def judged(views, t):
        start = F.greatest(t - SPIKE_HISTORY, F.lit(0))
        usual = F.when(views >= SPIKE_VIEWS, _median(F.slice("values", start + 1, t - start)))
        return F.struct(t.alias("t"), views.alias("views"), usual.alias("usual"))

    spikes = F.filter(F.transform("values", judged), lambda d: d["views"] > SPIKE_FACTOR * d["usual"])
    rows = series_arrays(wide, ["page"], how=PRESENT_ONLY).select("page", F.inline(spikes))
    run = F.col("t") - F.row_number().over(Window.partitionBy("page").orderBy("t"))
    events = rows.withColumn("run", run).groupBy("page", "run").agg(
        F.min("t").alias("first"),
        F.max("t").alias("last"),
        F.max(F.struct("views", (-F.col("t")).alias("back"))).alias("peak"),
        F.sum("views").alias("total_views"),
        F.min_by("usual", "t").alias("usual_views"),
    )
    return events.select(
        "page",
        day_at(days, F.col("first")).alias("first_day"),
        day_at(days, F.col("last")).alias("last_day"),
        day_at(days, -F.col("peak.back")).alias("peak_day"),
        F.col("peak.views").alias("peak_views"),
        "total_views",
        "usual_views",
    )


PAGE_SPIKE_EVENTS_SQL = f"""WITH cells AS (FROM wide_views UNPIVOT INCLUDE NULLS (views FOR col IN (COLUMNS(* EXCLUDE (page))))),
daily AS (SELECT page, {SQL_DAY} AS day, avg(views) AS views FROM cells GROUP BY ALL),
judged AS (SELECT *, median(views) OVER (PARTITION BY page ORDER BY day
             RANGE BETWEEN INTERVAL 22 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS usual FROM daily),
spikes AS (SELECT *, day - (row_number() OVER (PARTITION BY page ORDER BY day))::INTEGER AS run
           FROM judged WHERE views >= 100 AND views > 5 * usual)
SELECT page, min(day) AS first_day, max(day) AS last_day, arg_max(day, (views, -epoch(day))) AS peak_day,
       max(views) AS peak_views, sum(views) AS total_views, arg_min(usual, day) AS usual_views
FROM spikes GROUP BY page, run"""


def pooled_page_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of each page's last 100 days, one day ahead, by one model for all pages.

    The model is fitted on the days before the test days.
    """
    wide = wide_views(spark, data_dir)
    days, series = day_columns(wide), page_series(wide)
    first = len(days) - TEST_SIZE
    found = pooled.forecast(series, pooled.fit(series, first), first)
    return found.select("page", day_at(days, F.col("t")).alias("day"), "actual", "previous", "forecast")


def revised_history(wide: DataFrame, following: DataFrame) -> DataFrame:
    """Each page's history, with values from the following export where it has them: ``page, values, later``.

    ``later`` holds the values of the days that only the following export covers, NULL where it has none.
    """
    days, later = day_columns(wide), day_columns(following)
    shift, horizon = (later[0][1] - days[0][1]).days, (later[-1][1] - days[-1][1]).days
    newer = series_arrays(following, ["page"], how=PRESENT_ONLY).select("page", F.col("values").alias("newer"))
    revised = F.transform("values", lambda v, t: F.coalesce(F.get("newer", t - shift), v, F.lit(0.0)))
    history = series_arrays(wide, ["page"], how=PRESENT_ONLY).join(newer, "page", "left")
    return history.select("page", revised.alias("values"), F.slice("newer", len(days) - shift + 1, horizon).alias("later"))


def level_ahead(k: Column) -> Column:
    """Log level forecast ``k`` days ahead from the columns of a fitted ARIMA(1,1,1)."""
    step = F.col("forecast_log") - F.col("y_last") - F.col("mu")
    return F.col("y_last") + k * F.col("mu") + step * (1 - F.pow("phi", k)) / (1 - F.col("phi"))


def page_horizon_forecast_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's forecast for each day that only the following export covers, with its error.

    The history takes revised values from the following export where it has them. Pages
    whose series cannot be modelled keep their rows, without a forecast.
    """
    wide, following = wide_views(spark, data_dir), wide_views_next(spark, data_dir)
    last_day = day_columns(wide)[-1][1]
    horizon = (day_columns(following)[-1][1] - last_day).days
    history = materialize(revised_history(wide, following))
    fits = modeling.arima_fit(history, ["page"], log_offset=1.0, partitions=page_tasks(wide))
    rows = fits.join(history.select("page", "later"), "page").withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    rows = rows.withColumn("forecast", F.exp(level_ahead(F.col("k"))) - 1).withColumn("actual", F.get("later", F.col("k") - 1))
    error = F.when(F.col("actual") != 0, 100 * F.abs(F.col("forecast") - F.col("actual")) / F.col("actual"))
    day = F.date_add(F.lit(last_day), F.col("k")).alias("day")
    return rows.select("page", day, "forecast", "actual", error.alias("ape"), "mu", "phi", "theta", "status")


def page_week_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's days of the export's last 14 weeks, each week forecast from the days before it."""
    wide = wide_views(spark, data_dir)
    found = weekly.week_ahead(series_arrays(wide, ["page"], how=PRESENT_ONLY), TEST_WEEKS)
    return found.select("page", day_at(day_columns(wide), F.col("t")).alias("day"), "actual", "last_week", "forecast")


def complete_page_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's daily views from its first known day on, with estimates for the days the export lacks."""
    wide = wide_views(spark, data_dir)
    found = weekly.complete(series_arrays(wide, ["page"], how=PRESENT_ONLY))
    return found.select("page", day_at(day_columns(wide), F.col("t")).alias("day"), "views", "estimate")


def page_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a page's traffic moved lastingly to another level, with the levels on both sides."""
    wide = wide_views(spark, data_dir)
    series = series_arrays(wide, ["page"], how=PRESENT_ONLY).select("page", "values")
    found = level_shifts(series.repartition(page_tasks(wide, SHIFT_PAGES_PER_TASK), F.xxhash64("page")))
    return found.select("page", day_at(day_columns(wide), F.col("t")).alias("day"), "level_before", "level_after")


def related_pages(spark: SparkSession, data_dir: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every page, the ten others whose traffic moves most like its own from day to day.

    Pages are compared within blocks of about ``block_rows``; with more pages than that, a few of the weaker pairs are missed.
    """
    wide = wide_views(spark, data_dir)
    pages = wide.agg(F.approx_count_distinct("page")).first()[0]
    blocks = max(1, -(-pages // block_rows))
    series = series_arrays(wide, ["page"], how=PRESENT_ONLY)
    encoded = encode_steps(series, orders_needed(blocks, LEAST_CORRELATION))
    if blocks > 1:
        path = f"{output_dir(spark, 'related_pages', data_dir)}/steps-{uuid.uuid4().hex}"
        encoded.write.parquet(path)
        encoded = spark.read.schema(encoded.schema).parquet(path)
    return related_series(encoded, blocks, LEAST_CORRELATION, RELATED_PAGES).withColumnRenamed("other", "other_page")
