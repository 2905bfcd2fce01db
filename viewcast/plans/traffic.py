"""Reports and forecasts of the whole site's traffic, with its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewcast.functions.language import MODELLED_LANGUAGES, language_of
from viewcast.operators import feed as FD
from viewcast.operators import modeling, summaries
from viewcast.operators.coherent import reconcile
from viewcast.operators.series import long_to_arrays
from viewcast.plans.common import hourly_views, output_dir, page_tasks, wide_views, wide_views_next
from viewcast.plans.feed import FEED_VALID_SQL
from viewcast.plans.pages import level_ahead, revised_history
from viewcast.session import materialize
from viewcast.sources.wide import day_columns

ALL = "all"
#: Least forecast of any series: shares of a forecast of 0 are undefined.
LEAST_FORECAST = 0.001


def _valid_records(spark, data_dir, *columns):
    return FD.clean(FD.dedupe(hourly_views(spark, data_dir).select("rec_id", "project", "title", "hour", "views", *columns)))


def monthly_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct pages of every month by project, access method and agent, with all subtotals.

    Records are summed per page first. A page then has one row in each subtotal over access methods and agents, so its rows can be
    counted; no distinct count is needed, and a hot page is a few partial sums.
    """
    month = F.trunc("hour", "month").alias("month")
    rows = FD.normalised(_valid_records(spark, data_dir, "access", "agent"))
    by_page = rows.groupBy(month, *FD.PAGE, "access", "agent").agg(F.sum("views").alias("views"))
    with_all = lambda column: F.explode(F.array(F.col(column), F.lit(ALL))).alias(column)
    by_page = by_page.select("month", *FD.PAGE, with_all("access"), "agent", "views").select("month", *FD.PAGE, "access", with_all("agent"), "views")
    by_page = by_page.groupBy("month", *FD.PAGE, "access", "agent").agg(F.sum("views").alias("views"))
    keys = ["month", "project", "access", "agent"]
    report = by_page.select("month", with_all("project"), "access", "agent", "views")
    report = report.groupBy(*keys).agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("pages"))

    last = F.lag(F.struct("month", "views")).over(Window.partitionBy("project", "access", "agent").orderBy("month"))
    follows = F.add_months(last["month"], 1) == F.col("month")
    first = hourly_views(spark, data_dir).agg(F.trunc(F.min("hour"), "month")).scalar()
    previous = F.when(F.col("month") > first, F.when(follows, last["views"]).otherwise(F.lit(0)))
    return report.withColumn("previous_views", previous)


MONTHLY_TRAFFIC_REPORT_SQL = f"""WITH {FEED_VALID_SQL},
report AS (SELECT date_trunc('month', hour)::DATE AS month,
    CASE WHEN grouping(project) = 1 THEN 'all' ELSE project END AS project,
    CASE WHEN grouping(access) = 1 THEN 'all' ELSE access END AS access,
    CASE WHEN grouping(agent) = 1 THEN 'all' ELSE agent END AS agent,
    sum(views)::BIGINT AS views, count(DISTINCT page)::BIGINT AS pages
  FROM (SELECT *, (project, title) AS page FROM valid) v GROUP BY date_trunc('month', hour), CUBE (project, access, agent))
SELECT r.*, CASE WHEN r.month > (SELECT date_trunc('month', min(hour)) FROM hourly_views) THEN coalesce(b.views, 0) END AS previous_views
FROM report r LEFT JOIN report b ON b.month = r.month - INTERVAL 1 MONTH AND b.project = r.project AND b.access = r.access AND b.agent = r.agent"""


def feed_range_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and typical page traffic of each language for every range of months, from written daily summaries alone."""
    path = output_dir(spark, "feed_range_summaries", data_dir)
    summaries.write_summaries(summaries.daily_summaries(_valid_records(spark, data_dir), MODELLED_LANGUAGES), path)
    return summaries.month_ranges(summaries.read_summaries(spark, path), {"p50": 0.5, "p99": 0.99})


def coherent_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of every page, language and the whole site for the days only the following export covers, which add up.

    Each series has a model of its own. One that cannot be modelled keeps its last day's value.
    """
    wide, following = wide_views(spark, data_dir), wide_views_next(spark, data_dir)
    last_day = day_columns(wide)[-1][1]
    horizon = (day_columns(following)[-1][1] - last_day).days
    pages = materialize(revised_history(wide, following).withColumn("group", language_of("page")))
    by_language = pages.select("group", F.posexplode("values").alias("t", "v")).groupBy("group", "t").agg(F.sum("v").alias("value"))
    by_language = materialize(by_language)
    total = by_language.groupBy("t").agg(F.sum("value").alias("value")).withColumn("group", F.lit(ALL))

    def named(rows: DataFrame, level: str, name: str) -> DataFrame:
        return rows.select(F.lit(level).alias("level"), F.col(name).alias("name"), "values")

    series = named(pages, "part", "page")
    for rows, level in ((by_language, "group"), (total, "total")):
        series = series.union(named(long_to_arrays(rows, ["group"]), level, "group"))
    keys = ["level", "name"]
    fits = modeling.arima_fit(series, keys, log_offset=1.0, partitions=page_tasks(wide))
    fits = fits.join(series.select(*keys, F.element_at("values", -1).alias("last")), keys)
    ahead = fits.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    base = F.greatest(F.coalesce(F.exp(level_ahead(F.col("k"))) - 1, F.col("last")), F.lit(LEAST_FORECAST))
    base = materialize(ahead.select(*keys, "k", F.date_add(F.lit(last_day), F.col("k")).alias("day"), base.alias("base")))

    actual = F.coalesce(F.get("later", F.col("k") - 1), F.lit(0.0)).alias("actual")
    parts = base.where("level = 'part'").join(pages.select(F.col("page").alias("name"), "group", "later"), "name")
    groups = base.where("level = 'group'").select(F.col("name").alias("group"), "day", "base")
    found = reconcile(parts.select("name", "group", "day", "base", actual), groups, base.where("level = 'total'").select("day", "base"))
    level = F.when(F.col("level") == "part", "page").when(F.col("level") == "group", "language").otherwise(F.col("level"))
    return found.withColumn("level", level)
