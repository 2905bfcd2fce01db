"""The raw hourly view-count feed: deduplication, validation and roll-ups.

Each feed row is one partial count (page, access, agent, edge cache, hour). A
redelivered record repeats its ``rec_id`` as an exact copy, so distinct rows of ``rec_id``
and the needed columns are the records; that shuffle spreads evenly whatever the page skew. Every
roll-up after it aggregates with a map-side partial step, so a page that holds a
large share of all rows sends one partial row per task, not all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewcast.functions.language import language_of

PAGE = ["project", "title"]


def dedupe(feed: DataFrame) -> DataFrame:
    """One row per record: copies of a ``rec_id`` are equal, so a hash aggregation over all columns needs no sort."""
    return feed.distinct()


def normalised_project(col: str = "project") -> Column:
    """Host compared after trimming spaces and lower-casing."""
    return F.lower(F.trim(F.col(col)))


def invalid_reason() -> Column:
    """First failed rule of a record, or NULL for a valid record."""
    return (
        F.when(F.col("title").isNull(), F.lit("null_title"))
        .when(F.col("views").isNull(), F.lit("null_views"))
        .when(F.col("views") < 0, F.lit("negative_views"))
    )


def with_reason(feed: DataFrame) -> DataFrame:
    return feed.withColumn("reason", invalid_reason())


def clean(feed: DataFrame) -> DataFrame:
    """Valid records, unchanged."""
    return with_reason(feed).filter(F.col("reason").isNull()).drop("reason")


def quarantine(feed: DataFrame) -> DataFrame:
    """``(rec_id, reason)`` of invalid records."""
    return with_reason(feed).filter(F.col("reason").isNotNull()).select("rec_id", "reason")


def normalised(valid: DataFrame) -> DataFrame:
    """Valid records keyed by normalised page and calendar day."""
    return valid.withColumn("project", normalised_project()).withColumn("day", F.to_date("hour"))


def daily_rollup(valid: DataFrame, keys: tuple[str, ...] = ("access", "agent")) -> DataFrame:
    """Daily views and record counts per page, ``keys`` and day."""
    rows = normalised(valid)
    return rows.groupBy(*PAGE, *keys, "day").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("records")
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """``rec_id`` values held by more than one row, with their copy counts."""
    counts = feed.groupBy("rec_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


def arrival_lag(records: DataFrame) -> DataFrame:
    """Per day of ``hour``: records, records over 24 hours late and the longest lag."""
    # The difference of two wall-clock times does not depend on the session's time zone.
    lag_s = (F.col("loaded_at") - F.col("hour")).cast("interval second").cast("decimal(20,6)").cast("double")
    rows = records.select(F.to_date("hour").alias("day"), (lag_s / F.lit(3600.0)).alias("lag_hours"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag_hours") > 24).alias("late_records"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


def page_totals(valid: DataFrame) -> DataFrame:
    """Total valid views per normalised page, with its language tag."""
    rows = valid.withColumn("project", normalised_project())
    totals = rows.groupBy(*PAGE).agg(F.sum("views").alias("total_views"))
    return totals.withColumn("language", language_of("project"))


def top_pages(valid: DataFrame, languages: list[str], k: int = 5) -> DataFrame:
    """The ``k`` most viewed pages per language; ties by project, then title."""
    totals = page_totals(valid).filter(F.col("language").isin(languages))
    order = Window.partitionBy("language").orderBy(F.desc("total_views"), "project", "title")
    ranked = totals.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("language", F.col("rank").cast("int").alias("rank"), *PAGE, "total_views")


def language_daily_means(valid: DataFrame, languages: list[str], calendar_from: DataFrame | None = None) -> DataFrame:
    """Per language and day: valid views over the language's distinct pages.

    The calendar spans the first to the last day of ``calendar_from`` (by default
    the valid records); days without views give 0.
    """
    rows = normalised(valid).withColumn("language", language_of("project")).filter(F.col("language").isin(languages))
    daily = rows.groupBy("language", *PAGE, "day").agg(F.sum("views").alias("views"))
    # A page counts on its first day, so one pass gives both the sums and the number of pages.
    first = F.row_number().over(Window.partitionBy("language", *PAGE).orderBy("day")) == 1
    sums = daily.withColumn("first", first).groupBy("language", "day").agg(F.sum("views").alias("views"), F.count_if("first").alias("pages"))
    by_day = F.map_from_entries(F.collect_list(F.struct("day", "views")))
    totals = sums.groupBy("language").agg(by_day.alias("by_day"), F.sum("pages").alias("n_pages"))
    span_src = valid if calendar_from is None else calendar_from
    span = span_src.agg(F.min(F.to_date("hour")).alias("lo"), F.max(F.to_date("hour")).alias("hi"))
    bounds = span.select(F.struct("lo", "hi").alias("b")).scalar()
    calendar = totals.withColumn("day", F.explode(F.sequence(bounds["lo"], bounds["hi"])))
    views = F.coalesce(F.try_element_at("by_day", F.col("day")), F.lit(0))
    return calendar.select("language", "day", (views / F.col("n_pages")).alias("mean_views"))


def heavy_hitters(valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pages drawing at least ``min_share`` of all valid views, with their share.

    Per-page sums are combined map-side; the grand total is a scalar subquery over
    the same sums, so no join is needed. The shares are exact, which meets any
    approximation bound.
    """
    totals = page_totals(valid)
    grand = totals.agg(F.sum("total_views")).scalar()
    share = F.col("total_views") / grand
    return totals.select(*PAGE, share.alias("est_share")).filter(F.col("est_share") >= min_share)
