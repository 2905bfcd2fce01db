"""Segmentation of the wide export: language tags, daily means and page rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.functions.language import label_of, language_of
from viewcast.operators.series import (
    DAY_SUMS,
    explode_series,
    language_long,
    modelled,
    page_series,
    series_arrays,
    with_language,
)
from viewcast.plans.common import SQL_DAY, SQL_LANGUAGE, SQL_MODELLED, wide_views
from viewcast.sources.wide import day_columns


def language_daily_series(spark: SparkSession, data_dir: str, languages=None) -> DataFrame:
    """Long form ``(language, day, t, mean_views)`` of the modelled languages."""
    return language_long(wide_views(spark, data_dir), languages, value="mean_views")


def language_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean views per page record of each modelled language, every day.

    One aggregation over the wide rows: partial sums per language and day are
    combined map-side, so the shuffle carries a few rows per task.
    """
    return language_daily_series(spark, data_dir).select("language", "day", "mean_views")


LANGUAGE_SERIES_SQL = f"""
tagged AS (SELECT {SQL_LANGUAGE} AS language, * FROM wide_views),
kept AS (SELECT * FROM tagged WHERE language IN {SQL_MODELLED}),
n AS (SELECT language, count(*) AS n_rows FROM kept GROUP BY language),
cells AS (FROM kept UNPIVOT INCLUDE NULLS (views FOR col IN (COLUMNS(* EXCLUDE (page, language))))),
sums AS (SELECT language, {SQL_DAY} AS day, sum(coalesce(views, 0)) AS s FROM cells GROUP BY ALL),
series AS (
  SELECT s.language, s.day,
         (row_number() OVER (PARTITION BY s.language ORDER BY s.day) - 1)::INTEGER AS t,
         s.s / n.n_rows AS x
  FROM sums s JOIN n USING (language))
"""

LANGUAGE_DAILY_MEANS_SQL = f"WITH {LANGUAGE_SERIES_SQL} SELECT language, day, x AS mean_views FROM series"


def daily_mean_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct page's daily series; repeated rows of a key are averaged."""
    wide = wide_views(spark, data_dir)
    days = day_columns(wide)
    return explode_series(page_series(wide), ["page"], days, "mean_views").select("page", "day", "mean_views")


PAGE_SERIES_SQL = f"""
n AS (SELECT page, count(*) AS n_rows FROM wide_views GROUP BY page),
cells AS (FROM wide_views UNPIVOT INCLUDE NULLS (views FOR col IN (COLUMNS(* EXCLUDE (page))))),
sums AS (SELECT page, {SQL_DAY} AS day, sum(coalesce(views, 0)) AS s, count(views) AS present
         FROM cells GROUP BY ALL),
pseries AS (
  SELECT s.page, s.day,
         (row_number() OVER (PARTITION BY s.page ORDER BY s.day) - 1)::INTEGER AS t,
         s.s / n.n_rows AS x, s.present
  FROM sums s JOIN n USING (page))
"""

DAILY_MEAN_VIEWS_SQL = f"WITH {PAGE_SERIES_SQL} SELECT page, day, x AS mean_views FROM pseries"


def tag_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row with its language tag; repeated rows stay."""
    return wide_views(spark, data_dir).select("page", language_of("page").alias("language"))


TAG_LANGUAGE_SQL = f"SELECT page, {SQL_LANGUAGE} AS language FROM wide_views"


def label_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag present with its display name (NULL outside the eight segments)."""
    tags = wide_views(spark, data_dir).select(language_of("page").alias("language")).distinct()
    return tags.select("language", label_of("language").alias("label"))


LABEL_LANGUAGE_SQL = f"""
SELECT language, CASE language WHEN 'en' THEN 'English' WHEN 'zh' THEN 'Chinese'
  WHEN 'ja' THEN 'Japanese' WHEN 'fr' THEN 'French' WHEN 'de' THEN 'German'
  WHEN 'ru' THEN 'Russian' WHEN 'es' THEN 'Spanish' WHEN 'no_lang' THEN 'Unidentified' END AS label
FROM (SELECT DISTINCT {SQL_LANGUAGE} AS language FROM wide_views)
"""


def pages_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct pages per tag, tags outside the eight included."""
    tagged = wide_views(spark, data_dir).select("page", language_of("page").alias("language"))
    return tagged.groupBy("language").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("page").alias("pages")
    )


PAGES_PER_LANGUAGE_SQL = f"""
SELECT language, count(*) AS rows, count(DISTINCT page) AS pages
FROM (SELECT page, {SQL_LANGUAGE} AS language FROM wide_views) GROUP BY language
"""


def select_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows tagged with one of the eight segments; other tags are dropped."""
    return modelled(with_language(wide_views(spark, data_dir))).select("page", "language")


SELECT_LANGUAGES_SQL = f"""
SELECT page, language FROM (SELECT page, {SQL_LANGUAGE} AS language FROM wide_views)
WHERE language IN {SQL_MODELLED}
"""


def page_totals_frame(wide: DataFrame) -> DataFrame:
    """``(page, language, total_views)``: the sum of all non-null day cells of a key."""
    sums = series_arrays(wide, ["page"], how=DAY_SUMS)
    total = F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x)
    return sums.select("page", language_of("page").alias("language"), total.alias("total_views"))


def page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_totals_frame(wide_views(spark, data_dir))


PAGE_TOTALS_SQL = f"""
WITH cells AS (FROM wide_views UNPIVOT INCLUDE NULLS (views FOR col IN (COLUMNS(* EXCLUDE (page)))))
SELECT page, {SQL_LANGUAGE} AS language, coalesce(sum(views), 0)::DOUBLE AS total_views
FROM cells GROUP BY page
"""


def ranked_pages(wide: DataFrame, k: int) -> DataFrame:
    """Top ``k`` pages per modelled language; ties go to the smaller page."""
    totals = modelled(page_totals_frame(wide))
    order = Window.partitionBy("language").orderBy(F.desc("total_views"), F.asc("page"))
    return (
        totals.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("language", F.col("rank").cast("int").alias("rank"), "page", "total_views")
    )


def top_pages(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most viewed pages of each language segment."""
    return ranked_pages(wide_views(spark, data_dir), k)


TOP_PAGES_SQL = f"""
WITH cells AS (FROM wide_views UNPIVOT INCLUDE NULLS (views FOR col IN (COLUMNS(* EXCLUDE (page))))),
totals AS (SELECT page, {SQL_LANGUAGE} AS language, coalesce(sum(views), 0)::DOUBLE AS total_views
           FROM cells GROUP BY page),
ranked AS (SELECT language, (row_number() OVER (PARTITION BY language ORDER BY total_views DESC, page))::INTEGER AS rank,
                  page, total_views FROM totals WHERE language IN {SQL_MODELLED})
SELECT * FROM ranked WHERE rank <= 5
"""


def most_viewed_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most viewed page of each language segment."""
    return ranked_pages(wide_views(spark, data_dir), 1).select("language", "page", "total_views")


MOST_VIEWED_PAGE_SQL = TOP_PAGES_SQL.replace("WHERE rank <= 5", "WHERE rank = 1").replace(
    "SELECT * FROM ranked", "SELECT language, page, total_views FROM ranked"
)


def select_series(spark: SparkSession, data_dir: str, language: str = "en") -> DataFrame:
    """One language's daily mean series."""
    return language_daily_series(spark, data_dir, [language]).select("language", "day", "mean_views")


SELECT_SERIES_SQL = f"WITH {LANGUAGE_SERIES_SQL} SELECT language, day, x AS mean_views FROM series WHERE language = 'en'"


# Substring tokens the language filters look for, as the project runs them.
LANGUAGE_TOKENS = ["en", "ja", "de", "fr", "zh", "ru", "es", "no_lang"]


def filter_contains(spark: SparkSession, data_dir: str, tokens: list[str] | None = None) -> DataFrame:
    """Rows whose page key contains each token (case-sensitive, anywhere in the key).

    Kept as the plain substring filter it is: ``en`` also matches a key such as
    ``Agent_fr.wikipedia.org``. Segmentation uses the language tag instead.
    """
    toks = tokens or LANGUAGE_TOKENS
    rows = wide_views(spark, data_dir).select("page", F.explode(F.array(*[F.lit(t) for t in toks])).alias("token"))
    return rows.filter(F.col("page").contains(F.col("token"))).select("token", "page")


FILTER_CONTAINS_SQL = """
SELECT token, page FROM wide_views, (SELECT unnest(['en', 'ja', 'de', 'fr', 'zh', 'ru', 'es', 'no_lang']) AS token)
WHERE contains(page, token)"""
