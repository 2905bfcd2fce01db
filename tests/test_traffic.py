"""Coherent forecasts and range summaries against direct solutions."""

import datetime as dt

import duckdb
import numpy as np
import pytest

from viewcast.functions.language import MODELLED_LANGUAGES
from viewcast.operators import summaries
from viewcast.operators.coherent import reconcile
from viewcast.plans import pages, traffic
from viewcast.plans.feed import FEED_VALID_SQL


def test_reconciled_forecasts_solve_the_least_squares(spark):
    draw = np.random.default_rng(1)
    groups = {"a": 3, "b": 1, "c": 4}
    day, parts = dt.date(2020, 1, 1), [(f"{g}{n}", g) for g, size in groups.items() for n in range(size)]
    base = draw.lognormal(2, 1.5, len(parts) + len(groups) + 1)
    rows = [(name, g, day, float(b), 1.0) for (name, g), b in zip(parts, base)]
    own = [(g, day, float(b)) for g, b in zip(groups, base[len(parts) :])]
    found = reconcile(
        spark.createDataFrame(rows, "name string, group string, day date, base double, actual double"),
        spark.createDataFrame(own, "group string, day date, base double"),
        spark.createDataFrame([(day, float(base[-1]))], "day date, base double"),
    )
    found = {(r.level, r.name): r for r in found.collect()}
    adds = np.vstack([np.eye(len(parts)), [[g == other for _, g in parts] for other in groups], np.ones(len(parts))])
    weight = 1 / np.sqrt(base)
    solved = adds @ np.linalg.lstsq(adds * weight[:, None], base * weight, rcond=None)[0]
    names = [("part", name) for name, _ in parts] + [("group", g) for g in groups] + [("total", "all")]
    assert [found[n].forecast for n in names] == pytest.approx(solved, rel=1e-9)
    assert found["group", "c"].actual == 4 and found["total", "all"].actual == 8


def test_coherent_forecast_adds_up_and_keeps_its_promise(spark, small_dir):
    found = traffic.coherent_traffic_forecast(spark, small_dir).toPandas()
    scored = pages.page_horizon_forecast_scored(spark, small_dir).toPandas()
    assert len(found[found.level == "page"]) == len(scored) and (found.forecast > 0).all()
    sums = found.groupby(["day", "level"])[["forecast", "actual"]].sum().unstack()
    for column in ("forecast", "actual"):
        for level in ("page", "language"):
            assert sums[column, level].to_numpy() == pytest.approx(sums[column, "total"].to_numpy())
    change = ((found.forecast - found.actual) ** 2 / found.base).groupby(found.day).sum()
    assert (change <= ((found.base - found.actual) ** 2 / found.base).groupby(found.day).sum() * (1 + 1e-9)).all()
    both = found[found.level == "page"].merge(scored.dropna(subset="forecast"), left_on=["name", "day"], right_on=["page", "day"])
    assert both.base.to_numpy() == pytest.approx(both.forecast_y.clip(lower=0.001).to_numpy(), rel=1e-6)


def test_range_summaries_stay_within_their_bounds(spark, small_dir):
    found = traffic.feed_range_summaries(spark, small_dir).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW hourly_views AS SELECT * FROM read_parquet('{small_dir}/hourly_views.parquet')")
    daily = con.execute(
        f"""WITH {FEED_VALID_SQL} SELECT coalesce(nullif(regexp_extract(project, '(?s)([a-z]{{2}}).wikipedia.org', 1), ''), 'no_lang') AS language,
        project, title, day, date_trunc('month', day)::DATE AS month, sum(views)::BIGINT AS views FROM valid GROUP BY ALL"""
    ).df()
    daily = daily[daily.language.isin(MODELLED_LANGUAGES)]
    months = sorted(daily.month.unique())
    expected = {(lang, a, b) for lang, own in daily.groupby("language").month for a in months for b in months if ((own >= a) & (own <= b)).any()}
    assert {(r.language, np.datetime64(r.first_month), np.datetime64(r.last_month)) for r in found.itertuples()} == {(x, np.datetime64(a), np.datetime64(b)) for x, a, b in expected}
    for r in found.itertuples():
        own = daily[(daily.language == r.language) & (daily.month >= np.datetime64(r.first_month)) & (daily.month <= np.datetime64(r.last_month))]
        assert r.views == own.views.sum() and r.approx_pages == len(own[["project", "title"]].drop_duplicates())
        for q, value in ((0.5, r.p50), (0.99, r.p99)):
            assert (own.views < value).mean() <= q + 0.01 and (own.views <= value).mean() >= q - 0.01


def test_a_new_day_leaves_earlier_ones_alone(spark, small_dir, tmp_path):
    path = str(tmp_path / "summaries")
    records = traffic._valid_records(spark, small_dir).where("hour < timestamp_ntz'2015-07-12'")
    summaries.write_summaries(summaries.daily_summaries(records.where("hour < timestamp_ntz'2015-07-11'"), MODELLED_LANGUAGES), path)
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "summaries").glob("day=*/*.parquet")}
    last = summaries.daily_summaries(records.where("hour >= timestamp_ntz'2015-07-11'"), MODELLED_LANGUAGES)
    for _ in range(2):
        summaries.write_summaries(last, path)
    assert files and all(f.stat().st_mtime_ns == t for f, t in files.items())
    whole = summaries.daily_summaries(records, MODELLED_LANGUAGES)
    views = lambda table: sorted((r.day, r.language, r.views) for r in table.select("day", "language", "views").collect())
    assert views(summaries.read_summaries(spark, path)) == views(whole)
