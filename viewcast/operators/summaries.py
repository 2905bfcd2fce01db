"""Small daily summaries of the feed that answer questions about any range of days.

A summary holds a language's views of one day, a sketch of the pages viewed and a sketch of the views per page. Sketches
of different days merge without the records they came from, and their size does not grow with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions.language import language_of
from viewcast.operators.feed import PAGE, normalised

#: Binary logarithm of the pages a sketch counts exactly; the error of larger counts is about 1 in 90.
PAGE_ENTRIES = 13
#: Accuracy of the views per page: ranks are right to about 3 in 1000.
VIEW_ENTRIES = 1000
SUMMARY = "language string, views bigint, pages binary, page_views binary, day date"


def daily_summaries(valid: DataFrame, languages: list[str]) -> DataFrame:
    """One row per language and day with a valid record."""
    rows = normalised(valid).withColumn("language", language_of("project")).where(F.col("language").isin(languages))
    by_page = rows.groupBy("language", *PAGE, "day").agg(F.sum("views").alias("views"))
    page = F.concat("project", F.lit("\n"), "title")
    return by_page.withColumn("page", page).groupBy("language", "day").agg(
        F.sum("views").alias("total"),
        F.theta_sketch_agg("page", PAGE_ENTRIES).alias("pages"),
        F.kll_sketch_agg_bigint("views", VIEW_ENTRIES).alias("page_views"),
    ).select("language", F.col("total").alias("views"), "pages", "page_views", "day")


def write_summaries(summaries: DataFrame, path: str) -> None:
    """Adds days to a table of summaries, each in a folder of its own. Days written before are replaced, all others stay untouched."""
    days = summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    days.partitionBy("day").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(path)


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("views").alias("views"), F.theta_union_agg("pages", PAGE_ENTRIES).alias("pages"), F.kll_merge_agg_bigint("page_views", VIEW_ENTRIES).alias("page_views")
    )


def month_ranges(summaries: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Views, distinct pages and quantiles of daily views per page, for every range of calendar months.

    Months run from the first to the last one in the table. A language has a row for each range in which it has a record.
    Returns ``language, first_month, last_month, views, approx_pages`` and one column for each of ``quantiles``.
    """
    month = F.trunc("day", "month")
    bounds = summaries.agg(F.struct(F.min(month).alias("first"), F.max(month).alias("last"))).scalar()
    months = _merged(summaries.withColumn("month", month), "language", "month")
    step = F.expr("interval 1 month")
    months = months.withColumn("first_month", F.explode(F.sequence(bounds["first"], F.col("month"), step)))
    months = months.withColumn("last_month", F.explode(F.sequence(F.col("month"), bounds["last"], step)))
    ranges = _merged(months, "language", "first_month", "last_month")
    values = [F.kll_sketch_get_quantile_bigint("page_views", F.lit(q)).cast("double").alias(name) for name, q in quantiles.items()]
    return ranges.select("language", "first_month", "last_month", "views", F.round(F.theta_sketch_estimate("pages")).cast("long").alias("approx_pages"), *values)
