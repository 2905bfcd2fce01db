"""Weekly forecasts and completed series: what they may look at, and how good they are."""

import numpy as np
import pandas as pd
import pytest

from viewcast.functions import weekly as kernel
from viewcast.operators import pooled, weekly
from viewcast.plans import pages


def _made_up(spark, days=140):
    """A page with a weekly rhythm and gaps, one that starts late, one of zeros and one without values."""
    t = np.arange(days)
    rhythm = np.exp(5 + 0.5 * np.sin(2 * np.pi * t / 7)).round()
    rows = [("rhythm", rhythm.copy()), ("late", np.where(t < 120, np.nan, rhythm)), ("zeros", np.zeros(days)), ("none", np.full(days, np.nan))]
    rows[0][1][[30, 31, 100, 139]] = np.nan
    rows = [(name, [None if np.isnan(x) else float(x) for x in v]) for name, v in rows]
    return spark.createDataFrame(rows, "page string, xs array<double>").withColumnRenamed("xs", "values"), rhythm


def test_forecasts_use_earlier_weeks_only():
    y = np.log1p(np.random.default_rng(1).poisson(40, (5, 100)).astype(float))
    before = kernel.predictions(y, horizon=7, every=7, first=58)
    y[:, 72:] += 3
    after = kernel.predictions(y, horizon=7, every=7, first=58)
    assert before.shape == (5, 6, 7)
    assert (before[:, :3] == after[:, :3]).all() and (before[:, 3:] != after[:, 3:]).all()


def test_week_ahead_of_odd_pages(spark):
    series, rhythm = _made_up(spark)
    found = weekly.week_ahead(series, 4).toPandas().set_index(["page", "t"]).sort_index()
    assert len(found) == 4 * 28 and found.forecast.notna().all() and (found.forecast >= 0).all()
    assert (found.loc["zeros"].forecast == 0).all() and (found.loc["none"].forecast == 0).all() and found.loc["none"].actual.isna().all()
    assert found.loc["rhythm"].forecast.to_numpy() == pytest.approx(rhythm[-28:], rel=0.25)
    assert found.loc[("late", 119), "last_week"] == 0 and found.loc[("late", 130), "last_week"] == rhythm[123]
    assert found.loc[("rhythm", 114), "last_week"] == rhythm[107]


def test_completed_days(spark):
    series, rhythm = _made_up(spark)
    found = weekly.complete(series).toPandas().set_index(["page", "t"]).sort_index()
    assert found.groupby("page").size().to_dict() == {"late": 20, "rhythm": 140, "zeros": 140}
    gaps = found[found.views.isna()]
    assert [t for _, t in gaps.index] == [30, 31, 100, 139]
    assert gaps.estimate.to_numpy() == pytest.approx(rhythm[[30, 31, 100, 139]], rel=0.35)
    known = found[found.views.notna()]
    assert (known.views == known.estimate).all()


def _error(expected, actual):
    return np.sqrt(np.mean((np.log1p(expected) - np.log1p(actual)) ** 2))


def test_forecasts_beat_last_week_and_need_their_rhythm(spark, medium_dir):
    found = pages.page_week_ahead_forecast(spark, medium_dir).toPandas().sort_values(["page", "day"]).reset_index(drop=True)
    week = np.arange(len(found)) // 7
    flat = np.expm1(np.log1p(found.forecast).groupby(week).transform("mean"))
    known = found.actual.notna()
    error = _error(found.forecast[known], found.actual[known])
    assert error < 0.8 * _error(found.last_week[known], found.actual[known])
    assert error < 0.97 * _error(flat[known], found.actual[known])


def test_estimates_beat_the_last_known_value(spark, medium_dir):
    """The following export holds many of the values that the first one lacks."""
    found = pages.complete_page_series(spark, medium_dir).toPandas().sort_values(["page", "day"])
    found["last"] = found.groupby("page").views.ffill()
    later = spark.read.parquet(f"{medium_dir}/wide_views_next.parquet").toPandas().groupby("page").mean().stack().rename("v").reset_index()
    later["day"] = later.level_1.str[2:].str.replace("_", "-")
    found["day"] = found.day.astype(str)
    both = found[found.views.isna()].merge(later, on=["page", "day"])
    assert len(both) >= 100
    assert _error(both.estimate, both.v) < 0.87 * _error(both["last"], both.v)


def test_long_batches_are_taken_in_parts():
    """A task's memory follows the part, not the batch that Spark sends."""
    parts = list(pooled._parts(iter([pd.DataFrame({"values": range(1300)}), pd.DataFrame({"values": []})])))
    assert max(map(len, parts)) <= pooled.SERIES_AT_ONCE
    assert [v for p in parts for v in p["values"]] == list(range(1300))
