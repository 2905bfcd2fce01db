"""Store upserts, feed jobs and approximate summaries against brute force."""

import os
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import data_root
from viewcast.operators import store as store_operators
from viewcast.operators.store import export_values, merge_into_store, read_store, write_store
from viewcast.plans import feed, forecasting, store


def test_merge_is_repeatable(spark, small_dir, tmp_path):
    path = str(tmp_path / "store")
    first = spark.read.parquet(f"{small_dir}/wide_views.parquet")
    nxt = spark.read.parquet(f"{small_dir}/wide_views_next.parquet")
    write_store(export_values(first), path)
    merge_into_store(spark, path, export_values(nxt))
    once = sorted(map(tuple, read_store(spark, path).collect()), key=str)
    merge_into_store(spark, path, export_values(nxt))
    twice = sorted(map(tuple, read_store(spark, path).collect()), key=str)
    assert once == twice
    assert read_store(spark, path).groupBy("page", "day").count().filter(F.col("count") > 1).count() == 0


def test_store_tasks_do_not_grow_with_the_pages(spark, tmp_path, monkeypatch):
    """A task writes a share of one month, however many pages the store has."""
    monkeypatch.setattr(store_operators, "ROWS_PER_TASK", 500, raising=False)
    path = str(tmp_path / "store")
    values = spark.range(4000).selectExpr("concat('p', id % 100) page", "date_add(date'2016-01-12', cast(id div 100 as int)) day", "1D views")
    following = values.selectExpr("page", "date_add(day, 10) day", "2D views")
    for write, rows in ((lambda: write_store(values, path), 4000), (lambda: merge_into_store(spark, path, following), 5000)):
        write()
        files = spark.read.parquet(path).groupBy(F.input_file_name().alias("file")).agg(F.count("*").alias("rows")).toPandas()
        assert files["rows"].sum() == rows
        assert files["rows"].max() < 1000


def test_rerun_does_not_double_count(spark, small_dir):
    a = feed.feed_daily_rollup(spark, small_dir).agg(F.sum("views")).first()[0]
    b = feed.feed_daily_rollup(spark, small_dir).agg(F.sum("views")).first()[0]
    assert a == b


def test_quarantine_plus_clean_is_every_record(spark, small_dir):
    q = feed.feed_validate_quarantine(spark, small_dir).count()
    distinct = spark.read.parquet(f"{small_dir}/hourly_views.parquet").select("rec_id").distinct().count()
    clean = feed.validated(spark, feed.output_dir(spark, "feed_validation", small_dir), "clean")
    assert clean.count() + q == distinct
    assert clean.select("rec_id").distinct().count() == clean.count()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approximate_summaries_within_bounds(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW w AS SELECT * FROM read_parquet('{data_dir}/wide_views.parquet')")
    exact = dict(
        con.execute(
            "SELECT coalesce(nullif(regexp_extract(page, '(?s)([a-z]{2}).wikipedia.org', 1), ''), 'no_lang') l,"
            " count(DISTINCT page) FROM w GROUP BY l"
        ).fetchall()
    )
    approx = {r.language: r.approx_pages for r in feed.approx_distinct_pages_per_language(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= (0 if v <= 10 else 0.05 * v)
    cells = con.execute(
        "SELECT l, list(v ORDER BY v) FROM (SELECT coalesce(nullif(regexp_extract(page, '(?s)([a-z]{2}).wikipedia.org', 1), ''), 'no_lang') l,"
        " v FROM w UNPIVOT (v FOR c IN (COLUMNS(* EXCLUDE (page))))) WHERE l IN ('en','fr','zh','de','es','ja','ru','no_lang') GROUP BY l"
    ).fetchall()
    q = {r.language: r for r in feed.approx_view_quantiles(spark, data_dir).collect()}
    for lang, values in cells:
        n = len(values)
        for qq, got in ((0.5, q[lang].p50), (0.9, q[lang].p90), (0.99, q[lang].p99)):
            target = -(-int(qq * n * 1000000) // 1000000)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_page_fits_report_their_own_likelihood(spark, small_dir):
    """The reported likelihood equals the likelihood at the reported parameters."""
    import numpy as np

    from viewcast.functions import arima
    from viewcast.operators.series import page_series

    fits = {r.page: r for r in forecasting.page_arima_fit(spark, small_dir).collect()}
    series = {r.page: np.array(r.values) for r in page_series(spark.read.parquet(f"{small_dir}/wide_views.parquet")).collect()}
    checked = 0
    for page, r in fits.items():
        if r.status == "invalid_input":
            assert r.loglik is None
            continue
        w = np.diff(np.log(series[page] + 1.0))[None, :]
        ll = arima.evaluate(w, r.mu, r.phi, r.theta)["loglik"][0]
        assert ll == pytest.approx(r.loglik, abs=1e-6)
        checked += 1
    assert checked > 0


def test_lag_does_not_depend_on_the_time_zone(spark):
    from viewcast.operators.feed import arrival_lag

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2016-11-06 00:30:00' hour, timestamp_ntz'2016-11-06 02:00:00' loaded_at")
        assert arrival_lag(row).first().max_lag_hours == 1.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_distinct_pages_are_exact_for_small_tags_and_close_for_large_ones(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") < 5000, "a").otherwise("b").alias("language"), F.concat(F.lit("p"), "id").alias("page"))
    found = {r.language: r.approx_pages for r in feed.approx_distinct_pages(rows.union(rows)).collect()}
    assert found["a"] == 5000
    assert abs(found["b"] - 55_000) < 0.03 * 55_000


def test_csv_keeps_white_space_in_keys(spark, small_dir):
    from viewcast.plans.common import wide_views
    from viewcast.plans.profile import read_wide_csv_inferred

    keys = lambda df: sorted(r.page for r in df.select("page").collect())
    assert keys(read_wide_csv_inferred(spark, small_dir)) == keys(wide_views(spark, small_dir))


def test_invalid_series_have_no_observations(spark):
    from viewcast.operators.modeling import arima_fit

    series = spark.createDataFrame([("bad", [0.0] * 60)], "key string, xs array<double>")
    series = series.withColumnRenamed("xs", "values")
    row = arima_fit(series, ["key"]).first()
    assert row.status == "invalid_input" and row.nobs is None

def test_revision_report_sends_no_side_whole_to_every_task(spark, small_dir):
    """A page's values are one array, whose length the planner does not see when it looks for small tables."""
    found = store.export_revision_report(spark, small_dir)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() > 0


def test_daily_rollup_counts_a_record_delivered_again_once(spark, tmp_path):
    """Made-up feed: one record comes again at a later time and from another source."""
    columns = "rec_id long, project string, title string, page_id long, access string, agent string, source string, hour timestamp, views long, loaded_at timestamp"
    hour = datetime(2016, 1, 1, 5)
    rows = [(1, "en", "A", 7, "web", "user", source, hour, 3, hour + timedelta(hours=late)) for source, late in (("x", 1), ("y", 9))]
    rows.append((2, "en", "A", 7, "web", "user", "x", hour, 4, hour))
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/hourly_views.parquet")
    assert [(r.views, r.records) for r in feed.feed_daily_rollup(spark, str(tmp_path)).collect()] == [(7, 2)]
