"""Batch jobs over the hourly feed, and approximate summaries of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions.language import MODELLED_LANGUAGES, language_of
from viewcast.operators import feed as FD
from viewcast.operators.series import DAY_SUMS, array_sql, modelled, series_arrays, with_language
from viewcast.plans.common import SQL_DAY, SQL_LANGUAGE, SQL_MODELLED, hourly_views, output_dir, table, wide_views
from viewcast.sources.wide import day_at, day_columns


def _records(spark, data_dir, *columns):
    """The feed's records with the columns a job needs."""
    return FD.dedupe(hourly_views(spark, data_dir).select("rec_id", *columns))


def validate_feed(feed: DataFrame, path: str) -> None:
    """Writes every record once, in one job: valid records under ``table=clean`` and
    invalid ones, with their reason, under ``table=quarantine``. Reruns replace it."""
    records = FD.with_reason(FD.dedupe(feed))
    table = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    records.withColumn("table", table).write.mode("overwrite").partitionBy("table").parquet(path)


def validated(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One side of a validated feed; partition pruning reads only that side."""
    return spark.read.parquet(path).filter(F.col("table") == table).drop("table")


def feed_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the feed into clean and quarantined records; returns the quarantine."""
    path = output_dir(spark, "feed_validation", data_dir)
    validate_feed(hourly_views(spark, data_dir), path)
    return validated(spark, path, "quarantine").select("rec_id", "reason")


#: What the daily roll-up needs of a record; the source and the time of loading play no part in it.
ROLLUP_COLUMNS = ["rec_id", "project", "title", "access", "agent", "hour", "views"]

FEED_RECORDS_SQL = "recs AS (SELECT DISTINCT ON (rec_id) * FROM hourly_views)"
FEED_VALID_SQL = FEED_RECORDS_SQL + """,
valid AS (SELECT * EXCLUDE (project), lower(trim(project, ' ')) AS project, hour::DATE AS day FROM recs
          WHERE title IS NOT NULL AND views IS NOT NULL AND views >= 0)"""

FEED_VALIDATE_QUARANTINE_SQL = f"""WITH {FEED_RECORDS_SQL}
SELECT rec_id, CASE WHEN title IS NULL THEN 'null_title' WHEN views IS NULL THEN 'null_views' ELSE 'negative_views' END AS reason
FROM recs WHERE title IS NULL OR views IS NULL OR views < 0"""


def feed_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicates and validates the feed (quarantining bad records) and writes
    daily views per page, access method and agent; reruns replace the table."""
    base = output_dir(spark, "feed_daily_rollup", data_dir)
    validate_feed(hourly_views(spark, data_dir).select(*ROLLUP_COLUMNS), base + "/validated")
    daily = FD.daily_rollup(validated(spark, base + "/validated", "clean").drop("reason"))
    daily.write.mode("overwrite").parquet(base + "/daily")
    return spark.read.parquet(base + "/daily").select("project", "title", "access", "agent", "day", "views", "records")


FEED_DAILY_ROLLUP_SQL = f"""WITH {FEED_VALID_SQL}
SELECT project, title, access, agent, day, sum(views)::BIGINT AS views, count(*) AS records
FROM valid GROUP BY ALL"""


def feed_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the feed delivered more than once."""
    return FD.duplicate_deliveries(hourly_views(spark, data_dir))


FEED_DUPLICATE_DELIVERIES_SQL = "SELECT rec_id, count(*) AS copies FROM hourly_views GROUP BY rec_id HAVING count(*) > 1"


def feed_arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: records, records over a day late and the longest delay in hours."""
    return FD.arrival_lag(_records(spark, data_dir, "hour", "loaded_at"))


FEED_ARRIVAL_LAG_REPORT_SQL = f"""WITH {FEED_RECORDS_SQL}
SELECT hour::DATE AS day, count(*) AS records,
  count(*) FILTER (WHERE date_diff('microsecond', hour, loaded_at) > 86400000000::BIGINT) AS late_records,
  max(date_diff('microsecond', hour, loaded_at)) / 3.6e9 AS max_lag_hours
FROM recs GROUP BY ALL"""


def feed_language_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean views per page of each language, from the hourly feed."""
    records = _records(spark, data_dir, "project", "title", "hour", "views")
    return FD.language_daily_means(FD.clean(records), MODELLED_LANGUAGES, calendar_from=hourly_views(spark, data_dir))


FEED_LANGUAGE_DAILY_MEANS_SQL = f"""WITH {FEED_VALID_SQL},
tagged AS (SELECT *, {SQL_LANGUAGE.replace("page", "project")} AS language FROM valid),
kept AS (SELECT * FROM tagged WHERE language IN {SQL_MODELLED}),
pages AS (SELECT language, count(DISTINCT (project, title)) AS n_pages FROM kept GROUP BY language),
sums AS (SELECT language, day, sum(views) AS v FROM kept GROUP BY ALL),
cal AS (SELECT language, n_pages, unnest(generate_series((SELECT min(hour)::DATE FROM recs),
          (SELECT max(hour)::DATE FROM recs), INTERVAL 1 DAY))::DATE AS day FROM pages)
SELECT c.language, c.day, coalesce(s.v, 0) / c.n_pages AS mean_views FROM cal c LEFT JOIN sums s USING (language, day)"""


def feed_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-days on which the feed and the daily export of the same pages disagree.

    Both sides come down to one row per page before they are joined, so page-days are
    never shuffled and a page missing on either side is known at once.
    """
    export = table(spark, data_dir, "feed_export")
    days = day_columns(export)
    valid = FD.normalised(FD.clean(_records(spark, data_dir, "project", "title", "hour", "views")))
    page = F.concat("title", F.lit("_"), "project", F.lit("_all-access_all-agents")).alias("page")
    counted = valid.select(page, F.date_diff("day", F.lit(days[0][1])).alias("t"), "views").where(F.col("t").between(0, len(days) - 1))
    daily = counted.groupBy("page", "t").agg(F.sum("views").alias("views"))
    seen = daily.groupBy("page").agg(F.collect_list(F.struct("t", "views")).alias("seen"))
    both = series_arrays(export, ["page"], how=DAY_SUMS).select("page", "values").join(seen, "page", "full_outer")

    def pair(t, views):
        exported = F.coalesce(F.get("values", t), F.lit(0)).cast("long")
        return F.struct(t.alias("t"), views.cast("long").alias("feed_views"), exported.alias("export_views"))

    listed = F.coalesce("seen", F.array().cast("array<struct<t:int,views:bigint>>"))
    unlisted = F.array_except(F.sequence(F.lit(0), F.lit(len(days) - 1)), listed["t"])
    pairs = F.concat(F.transform(listed, lambda d: pair(d["t"], d["views"])), F.transform(unlisted, lambda t: pair(t, F.lit(0))))
    reason = F.when(F.col("values").isNull(), "not_in_export").when(F.col("seen").isNull(), "not_in_feed").otherwise("views_differ")
    rows = both.select("page", reason.alias("reason"), F.inline(F.filter(pairs, lambda d: d["feed_views"] != d["export_views"])))
    difference = (F.col("feed_views") - F.col("export_views")).alias("difference")
    return rows.select("page", day_at(days, F.col("t")).alias("day"), "feed_views", "export_views", difference, "reason")


FEED_EXPORT_RECONCILIATION_SQL = f"""WITH {FEED_VALID_SQL},
cells AS (FROM feed_export UNPIVOT INCLUDE NULLS (views FOR col IN (COLUMNS(* EXCLUDE (page))))),
exported AS (SELECT page, {SQL_DAY} AS day, coalesce(sum(views), 0)::BIGINT AS views FROM cells GROUP BY ALL),
fed AS (SELECT title || '_' || project || '_all-access_all-agents' AS page, day, sum(views)::BIGINT AS views FROM valid
        WHERE day BETWEEN (SELECT min(day) FROM exported) AND (SELECT max(day) FROM exported) GROUP BY ALL)
SELECT page, day, coalesce(f.views, 0) AS feed_views, coalesce(e.views, 0) AS export_views,
       coalesce(f.views, 0) - coalesce(e.views, 0) AS difference,
       CASE WHEN page NOT IN (SELECT page FROM feed_export) THEN 'not_in_export'
            WHEN page NOT IN (SELECT page FROM fed) THEN 'not_in_feed' ELSE 'views_differ' END AS reason
FROM fed f FULL JOIN exported e USING (page, day) WHERE coalesce(f.views, 0) <> coalesce(e.views, 0)"""


def feed_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most viewed pages of each language in the feed."""
    return FD.top_pages(FD.clean(_records(spark, data_dir, "project", "title", "views")), MODELLED_LANGUAGES, 5)


FEED_TOP_PAGES_SQL = f"""WITH {FEED_VALID_SQL},
totals AS (SELECT project, title, sum(views)::BIGINT AS total_views FROM valid GROUP BY ALL),
tagged AS (SELECT *, {SQL_LANGUAGE.replace("page", "project")} AS language FROM totals),
ranked AS (SELECT language, (row_number() OVER (PARTITION BY language ORDER BY total_views DESC, project, title))::INTEGER AS rank,
                  project, title, total_views FROM tagged WHERE language IN {SQL_MODELLED})
SELECT * FROM ranked WHERE rank <= 5"""


def approx_feed_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages drawing at least one percent of all valid views."""
    return FD.heavy_hitters(FD.clean(_records(spark, data_dir, "project", "title", "views")), 0.01)


APPROX_FEED_HEAVY_HITTERS_SQL = f"""WITH {FEED_VALID_SQL},
totals AS (SELECT project, title, sum(views) AS v FROM valid GROUP BY ALL)
SELECT project, title, v / (SELECT sum(v) FROM totals) AS est_share FROM totals
WHERE v / (SELECT sum(v) FROM totals) >= 0.01"""


def approx_distinct_pages(tagged: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct pages per tag from a theta sketch of ``2 ** log_entries`` entries.

    Tags with fewer pages than entries are counted exactly; the relative error of larger
    ones is about ``1 / sqrt(2 ** log_entries)``.
    """
    pages = F.theta_sketch_estimate(F.theta_sketch_agg("page", log_entries))
    return tagged.groupBy("language").agg(pages.cast("long").alias("approx_pages"))


def approx_distinct_pages_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct pages per language tag, all tags."""
    tagged = wide_views(spark, data_dir).select("page", language_of("page").alias("language"))
    return approx_distinct_pages(tagged)


APPROX_DISTINCT_PAGES_PER_LANGUAGE_SQL = f"""
SELECT language, count(DISTINCT page) AS approx_pages FROM (SELECT page, {SQL_LANGUAGE} AS language FROM wide_views)
GROUP BY language"""


def approx_view_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily page views per language.

    Cells are exploded per row and fed to a mergeable quantile sketch with a
    map-side partial step; rank error is at most ``1 / accuracy`` of the cells.
    """
    wide = modelled(with_language(wide_views(spark, data_dir)))
    days = day_columns(wide)
    cells = F.expr(array_sql("CAST({c} AS DOUBLE)", [c for c, _ in days]))
    values = wide.select("language", F.explode(cells).alias("v")).filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("language").agg(q.alias("q")).select(
        "language", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
