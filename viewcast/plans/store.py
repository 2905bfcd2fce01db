"""Long page-day store: loading the export, merging the next export, change reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions.language import language_of
from viewcast.operators.series import PRESENT_ONLY, modelled, series_arrays
from viewcast.operators.store import export_values, merge_into_store, read_store, repeated_keys, write_store
from viewcast.plans.common import SQL_DAY, SQL_LANGUAGE, SQL_MODELLED, output_dir, wide_views, wide_views_next
from viewcast.sources.wide import day_at, day_columns


def wide_export_to_series_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the export into the page-day store (replacing it) and reports keys held
    by more than one row beside it; returns the stored rows."""
    base = output_dir(spark, "series_store", data_dir)
    wide = wide_views(spark, data_dir)
    repeated_keys(wide).write.mode("overwrite").parquet(base + "/repeated_keys")
    write_store(export_values(wide), base + "/store")
    return read_store(spark, base + "/store").select("page", "language", "day", "views")


PRESENT_VALUES_SQL = f"""
cells AS (FROM wide_views UNPIVOT INCLUDE NULLS (views FOR col IN (COLUMNS(* EXCLUDE (page))))),
first_vals AS (SELECT page, {SQL_DAY} AS day, avg(views) AS views FROM cells GROUP BY ALL HAVING count(views) > 0),
cells2 AS (FROM wide_views_next UNPIVOT INCLUDE NULLS (views FOR col IN (COLUMNS(* EXCLUDE (page))))),
next_vals AS (SELECT page, {SQL_DAY} AS day, avg(views) AS views FROM cells2 GROUP BY ALL HAVING count(views) > 0)
"""

WIDE_EXPORT_TO_SERIES_STORE_SQL = f"""WITH {PRESENT_VALUES_SQL}
SELECT page, {SQL_LANGUAGE} AS language, day, views FROM first_vals"""


def merge_next_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the store from the export, upserts the following export into it and
    returns ``(page, day, views, origin)``."""
    base = output_dir(spark, "merged_store", data_dir)
    write_store(export_values(wide_views(spark, data_dir)), base + "/store")
    merge_into_store(spark, base + "/store", export_values(wide_views_next(spark, data_dir)))
    return read_store(spark, base + "/store").select("page", "day", "views", "origin")


MERGE_NEXT_EXPORT_SQL = f"""WITH {PRESENT_VALUES_SQL}
SELECT page, day, views, 'next' AS origin FROM next_vals
UNION ALL
SELECT f.page, f.day, f.views, 'first' FROM first_vals f
WHERE NOT EXISTS (SELECT 1 FROM next_vals n WHERE n.page = f.page AND n.day = f.day)"""


def export_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-days of the overlap whose value the following export changed."""
    first = wide_views(spark, data_dir)
    nxt = wide_views_next(spark, data_dir)
    overlap = sorted({d for _, d in day_columns(first)} & {d for _, d in day_columns(nxt)})
    if not overlap:
        return export_values(first).limit(0).select(
            "page", "day", F.col("views").alias("first_views"), F.col("views").alias("next_views"),
            F.col("views").alias("change"),
        )
    named = [{day: name for name, day in day_columns(wide)} for wide in (first, nxt)]
    old, new = (
        series_arrays(wide.select("page", *[names[day] for day in overlap]), ["page"], how=PRESENT_ONLY).select("page", F.col("values").alias(name))
        for wide, names, name in ((first, named[0], "old"), (nxt, named[1], "new"))
    )
    # One array a page looks small to the planner however long it is, so the kind of join is named: neither side is sent whole to every task.
    both = old.hint("merge").join(new.hint("merge"), "page")
    rows = both.select("page", F.posexplode(F.arrays_zip("old", "new")).alias("t", "v")).where("v.old <> v.new")
    rows = rows.select("page", "t", F.col("v.old").alias("first_views"), F.col("v.new").alias("next_views"))
    days = [(named[0][day], day) for day in overlap]
    return rows.select("page", day_at(days, F.col("t")).alias("day"), "first_views", "next_views", (F.col("next_views") - F.col("first_views")).alias("change"))


EXPORT_REVISION_REPORT_SQL = f"""WITH {PRESENT_VALUES_SQL}
SELECT f.page, f.day, f.views AS first_views, n.views AS next_views, n.views - f.views AS change
FROM first_vals f JOIN next_vals n USING (page, day)
WHERE f.views <> n.views AND f.day BETWEEN (SELECT min(day) FROM next_vals) AND (SELECT max(day) FROM first_vals)"""


def export_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys present in only one of the two exports: ``dropped`` or ``added``."""
    a = wide_views(spark, data_dir).select("page").distinct().withColumn("in_first", F.lit(True))
    b = wide_views_next(spark, data_dir).select("page").distinct().withColumn("in_next", F.lit(True))
    both = a.join(b, "page", "full_outer")
    change = F.when(F.col("in_next").isNull(), F.lit("dropped")).when(F.col("in_first").isNull(), F.lit("added"))
    return both.select("page", change.alias("change")).filter(F.col("change").isNotNull())


EXPORT_PAGE_CHANGES_SQL = """
SELECT page, 'dropped' AS change FROM (SELECT DISTINCT page FROM wide_views EXCEPT SELECT DISTINCT page FROM wide_views_next)
UNION ALL
SELECT page, 'added' FROM (SELECT DISTINCT page FROM wide_views_next EXCEPT SELECT DISTINCT page FROM wide_views)"""


def merged_language_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean views per page of each language over the merged span of both exports.

    The merge keeps, per page and day, the later export's value when it has one. The
    exports meet as one array per page, and only sums per language and day are shuffled
    after that. A language's denominator is its number of distinct pages in either export.
    """
    exports = {"earlier": wide_views(spark, data_dir), "later": wide_views_next(spark, data_dir)}
    places = {name: {day: i for i, (_, day) in enumerate(day_columns(wide))} for name, wide in exports.items()}
    start, end = min(map(min, places.values())), max(map(max, places.values()))
    calendar = [start + timedelta(days=n) for n in range((end - start).days + 1)]
    earlier, later = (
        series_arrays(modelled(wide.withColumn("language", language_of("page"))).drop("language"), ["page"], "page", how=PRESENT_ONLY)
        .select("page", F.col("values").alias(name))
        for name, wide in exports.items()
    )
    at = {name: F.lit([found.get(day, -1) for day in calendar]) for name, found in places.items()}
    merged = F.zip_with(at["later"], at["earlier"], lambda n, m: F.coalesce(F.get("later", n), F.get("earlier", m)))
    values = earlier.join(later, "page", "full").select(language_of("page").alias("language"), F.posexplode(merged).alias("t", "views"))
    means = values.groupBy("language", "t").agg((F.coalesce(F.sum("views"), F.lit(0.0)) / F.count(F.lit(1))).alias("mean_views"))
    return means.select("language", F.date_add(F.lit(start), F.col("t")).alias("day"), "mean_views")


MERGED_LANGUAGE_DAILY_MEANS_SQL = f"""WITH {PRESENT_VALUES_SQL},
merged AS (SELECT page, day, views FROM next_vals
           UNION ALL SELECT f.page, f.day, f.views FROM first_vals f
           WHERE NOT EXISTS (SELECT 1 FROM next_vals n WHERE n.page = f.page AND n.day = f.day)),
pages AS (SELECT language, count(*) AS n_pages FROM (
            SELECT DISTINCT page, {SQL_LANGUAGE} AS language FROM (SELECT page FROM wide_views UNION SELECT page FROM wide_views_next))
          WHERE language IN {SQL_MODELLED} GROUP BY language),
sums AS (SELECT {SQL_LANGUAGE} AS language, day, sum(views) AS total FROM merged GROUP BY ALL),
cal AS (SELECT language, n_pages, unnest(generate_series(
          (SELECT min(day) FROM (SELECT day FROM first_vals UNION ALL SELECT day FROM next_vals)),
          (SELECT max(day) FROM (SELECT day FROM first_vals UNION ALL SELECT day FROM next_vals)),
          INTERVAL 1 DAY))::DATE AS day FROM pages)
SELECT c.language, c.day, coalesce(s.total, 0) / c.n_pages AS mean_views
FROM cal c LEFT JOIN sums s USING (language, day)"""
