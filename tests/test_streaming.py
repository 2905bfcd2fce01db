"""Streaming jobs keep every record once, in whatever order its file is read."""

import datetime as dt

import numpy as np
import pytest

from viewcast.functions import arima
from viewcast.operators import feed as FD
from viewcast.streaming import feed as S
from viewcast.streaming import forecasts


def test_late_files_and_redeliveries(spark, small_dir, tmp_path):
    source, table, progress = (str(tmp_path / n) for n in ("source", "table", "progress"))
    feed = spark.read.parquet(f"{small_dir}/hourly_views.parquet").select(S.FEED_SCHEMA.names)
    middle = "loaded_at < timestamp_ntz'2016-03-01'"
    feed.where(f"not ({middle})").write.mode("append").parquet(source)
    S.run_dedupe(spark, source, table, progress)
    # The older half lands last, with the newer half delivered once more.
    feed.where(middle).write.mode("append").parquet(source)
    feed.where(f"not ({middle})").write.mode("append").parquet(source)
    S.run_dedupe(spark, source, table, progress, max_files_per_trigger=1)
    found = S.read_deduped(spark, table)
    assert found.count() == found.select("rec_id").distinct().count() == feed.select("rec_id").distinct().count()


def test_page_forecasts_equal_the_batch_recursion(spark, small_dir, tmp_path):
    """One file at a time, with the older half read last, a restart between, and an early end of the feed."""
    model = forecasts.DailyModel(dt.date(2015, 7, 2), dt.date(2016, 12, 31), mu=0.001, phi=0.3, theta=-0.7)
    feed = spark.read.parquet(f"{small_dir}/hourly_views.parquet").select(S.FEED_SCHEMA.names).where("loaded_at < timestamp_ntz'2016-12-30'")
    middle = "loaded_at < timestamp_ntz'2016-03-01'"
    source, out, progress = (str(tmp_path / n) for n in ("source", "out", "progress"))
    for part in (f"not ({middle}) and rec_id % 2 = 0", middle, f"not ({middle}) and rec_id % 2 = 1"):
        feed.where(part).coalesce(1).write.mode("append").parquet(source)
        forecasts.run_page_forecasts(spark, source, out, progress, model, max_files_per_trigger=1)
    forecasts.close_all_days(spark, out, model)
    found = {(r.project, r.title): (r.forecast_views, r.mean_log_error) for r in forecasts.page_forecasts(spark, out, model.last_day).collect()}

    daily = S.daily_table(spark, out).toPandas()
    assert daily["records"].sum() + S.late_counts(spark, out).agg({"late_records": "sum"}).first()[0] == feed.where("title is not null and views >= 0").select("rec_id").distinct().count()
    pages = sorted(set(zip(daily.project, daily.title)))
    y = np.zeros((len(pages), model.last + 1))
    for project, title, day, views in zip(daily.project, daily.title, daily.day, daily.views):
        y[pages.index((project, title)), (day - model.first_day).days] = views
    y = np.log1p(y)
    expected = arima.evaluate(np.diff(y), model.mu, model.phi, model.theta)
    assert set(found) == set(pages)
    assert [found[p][0] for p in pages] == pytest.approx(np.expm1(y[:, -1] + model.mu + expected["h_next"]), rel=1e-9)
    assert [found[p][1] for p in pages] == pytest.approx(np.abs(expected["resid"]).mean(axis=1), rel=1e-9)


def test_forecasts_are_published_as_days_close(spark, tmp_path):
    """Made-up counts of one page, then of another a week later."""
    model = forecasts.DailyModel(dt.date(2016, 1, 1), dt.date(2016, 1, 31))
    source, out, progress = (str(tmp_path / n) for n in ("source", "out", "progress"))
    for n, day in enumerate(("05", "12")):
        row = spark.sql(f"select {n}L rec_id, 'a.org' project, 't{n}' title, timestamp_ntz'2016-01-{day} 01:00:00' hour, 9L views, timestamp_ntz'2016-01-{day} 02:00:00' loaded_at")
        spark.createDataFrame([], S.FEED_SCHEMA).unionByName(row, allowMissingColumns=True).write.mode("append").parquet(source)
        forecasts.run_page_forecasts(spark, source, out, progress, model)
    assert forecasts.page_forecasts(spark, out, dt.date(2016, 1, 2)).first().forecast_views == 0
    after = forecasts.page_forecasts(spark, out, dt.date(2016, 1, 9)).collect()
    assert {r.title: r.forecast_views > 0 for r in after} == {"t0": True, "t1": False}


def test_landed_files_do_not_grow_with_the_days(spark, small_dir, tmp_path):
    """A micro-batch that spans many arrival days writes one file a task, not one for every day in every task."""
    source, table, progress = (str(tmp_path / n) for n in ("source", "table", "progress"))
    feed = spark.read.parquet(f"{small_dir}/hourly_views.parquet").select(S.FEED_SCHEMA.names)
    feed.write.parquet(source)
    S.run_dedupe(spark, source, table, progress)
    assert feed.selectExpr("to_date(loaded_at)").distinct().count() > 100
    assert len(list((tmp_path / "table").rglob("*.parquet"))) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("job, read, keys, limit", [
    (S.run_project_hourly, S.project_hourly_table, ["project", "hour"], "hour + interval 49 hours"),
    (S.run_daily_rollup, S.daily_table, ["project", "title", "day"], "timestampadd(day, 3, cast(day as timestamp_ntz))"),
])
def test_roll_ups_hold_no_batch_in_memory(spark, small_dir, tmp_path, monkeypatch, job, read, keys, limit):
    """Redelivered records, in the same micro-batch or a later one, count once without a cached copy of the batch."""
    source, out, progress = (str(tmp_path / n) for n in ("source", "out", "progress"))
    feed = spark.read.parquet(f"{small_dir}/hourly_views.parquet").select(S.FEED_SCHEMA.names)
    valid = feed.distinct().where("title is not null and views >= 0").selectExpr("*", "to_date(hour) day").withColumn("project", FD.normalised_project())
    expected = valid.where(f"loaded_at < {limit}").groupBy(keys).agg({"views": "sum", "rec_id": "count"}).collect()

    def refuse(*_):
        raise AssertionError("a micro-batch is cached")

    monkeypatch.setattr(type(feed), "persist", refuse)
    for part in (feed.union(feed), feed):
        part.write.mode("append").parquet(source)
        job(spark, source, out, progress)
    found = read(spark, out).select(*keys, "views", "records").collect()
    assert {tuple(r) for r in found} == {(*r[:-2], r["sum(views)"], r["count(rec_id)"]) for r in expected}
    late = spark.read.parquet(f"{out}/late")
    assert late.count() == late.select("rec_id").distinct().count() == valid.count() - sum(r["records"] for r in found) > 0


def test_first_deliveries_do_not_aggregate_every_column(spark, capsys):
    rows = spark.range(20).selectExpr("id % 8 rec_id", "concat('t', id % 8) title", "date'2016-01-05' arrival_day")
    landed = spark.range(3).selectExpr("date'2016-01-05' arrival_day", "id rec_id")
    found = S.first_deliveries(rows, landed)
    assert sorted((r.rec_id, r.title) for r in found.collect()) == [(n, f"t{n}") for n in range(3, 8)]
    capsys.readouterr()
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out
