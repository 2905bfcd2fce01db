"""Every page's next-day forecast, kept up to date as the hourly feed arrives.

The model is an ARIMA(1,1,1) with given parameters on ``ln(views + 1)``. Its recursion needs only the last
day's level, the next step's prediction and the error so far, so one short row per page carries all history. Each
micro-batch adds its counts to the pages' open days. A day closes when a record arrives that is too late
for the day; then every page moves on by that day, with zero views if it had none, and its forecast is published.

The result does not depend on how files are cut into micro-batches or in which order they are read: a page that
receives counts for a day already closed is computed again from the daily parts. State alternates between two folders, so that a replayed
micro-batch finds the state before it unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.streaming import feed as S

PAGE = ["project", "title"]
#: Days after a day's end until late records no longer count.
OPEN_DAYS = 3
STATE = "project string, title string, level double, step double, total_error double, counts array<struct<t: int, views: bigint>>"


@dataclass(frozen=True)
class DailyModel:
    """The model's parameters and the days it covers: ``first_day`` has number 0."""

    first_day: dt.date
    last_day: dt.date
    mu: float = 0.0
    phi: float = 0.1
    theta: float = -0.9

    @property
    def last(self) -> int:
        return (self.last_day - self.first_day).days

    def variances(self, last: int) -> np.ndarray:
        """Relative variance of the prediction of each day's change; the first change is that of day 1."""
        found = np.ones(last + 2)
        found[1] = (1 + 2 * self.phi * self.theta + self.theta**2) / (1 - self.phi**2)
        for t in range(2, last + 2):
            found[t] = 1 + self.theta**2 - self.theta**2 / found[t - 1]
        return found


def _moved(model: DailyModel, variance: np.ndarray, state: np.ndarray, levels: np.ndarray, first: int) -> np.ndarray:
    """Level, next step and total error after the days of ``levels`` (days, pages), which begin with day ``first``."""
    level, step, total = state
    for t, now in enumerate(levels, first):
        if t:
            change = now - level - model.mu
            error = change - step
            total = total + np.abs(error)
            step = model.phi * change + model.theta * error / variance[t]
        level = now
    return np.stack((level, step, total))


def advance(pages: DataFrame, model: DailyModel, closed: int) -> DataFrame:
    """Moves every page on from the day after ``start`` to day ``closed``, and keeps the counts of later days.

    ``pages`` has the columns of the state and ``start``, the last day the page's state includes (-1: none).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variance = model.variances(max(closed, 0))
        for batch in batches:
            if not batch.num_rows:
                continue
            state = np.stack([batch.column(n).to_numpy() for n in ("level", "step", "total_error")])
            starts, counts = batch.column("start").to_numpy(), batch.column("counts")
            page = np.repeat(np.arange(len(starts)), counts.value_lengths().to_numpy())
            day, views = (counts.flatten().field(n).to_numpy() for n in (0, 1))
            for start in np.unique(starts[starts < closed]).tolist():
                own = np.flatnonzero(starts == start)
                known = (starts[page] == start) & (day <= closed)
                seen = np.zeros((closed - start, len(own)))
                np.add.at(seen, (day[known] - start - 1, np.searchsorted(own, page[known])), views[known])
                state[:, own] = _moved(model, variance, state[:, own], np.log1p(seen), start + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("project"), batch.column("title"), *map(pa.array, state), counts],
                names=["project", "title", "level", "step", "total_error", "counts"],
            )

    moved = pages.select(*PAGE, "level", "step", "total_error", "counts", "start").mapInArrow(run, STATE)
    return moved.withColumn("counts", F.filter("counts", lambda c: c["t"] > closed))


def forecasts(state: DataFrame, model: DailyModel, closed: int) -> DataFrame:
    """Forecast of the day after ``closed`` and mean absolute error on the log scale, per page with a counted record."""
    views = F.exp(F.col("level") + model.mu + F.col("step")) - 1
    return state.select(*PAGE, views.alias("forecast_views"), (F.col("total_error") / max(closed, 1)).alias("mean_log_error"))


def run_page_forecasts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    model: DailyModel,
    max_files_per_trigger: int = S.FILES_PER_BATCH,
    interval: str | None = None,
):
    """Maintains the tables of ``run_daily_rollup`` and, under ``forecasts``, one forecast table per closed day.

    When a micro-batch closes several days, the forecast after the last of them is published. Late records are
    written aside and counted by ``late_counts``. Days outside the model's are left out.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        S.roll_up_batch(batch, batch_id, out_dir)
        before, closed = _closed_days(spark, out_dir, model, batch_id)
        state, reopened = _with_new_counts(spark, out_dir, model, batch_id, before)
        path = _state_path(out_dir, batch_id)
        advance(state, model, closed).write.mode("overwrite").parquet(path)
        if closed >= 0 and (closed > before or reopened):
            _publish(spark.read.schema(STATE).parquet(path), out_dir, model, closed)

    stream = S.read_feed_stream(spark, source_dir, max_files_per_trigger)
    return S._run(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir), interval)


def _state_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/state-{batch_id % 2}"


def _publish(state: DataFrame, out_dir: str, model: DailyModel, closed: int) -> None:
    day = model.first_day + dt.timedelta(days=closed)
    forecasts(state, model, closed).write.mode("overwrite").parquet(f"{out_dir}/forecasts/through={day}")


def _closed_days(spark: SparkSession, out_dir: str, model: DailyModel, batch_id: int) -> tuple[int, int]:
    """Numbers of the last day closed before this micro-batch and after it; -1 for none."""
    landed = spark.read.schema("batch int, arrival_day date").parquet(f"{out_dir}/landed").where(F.col("batch") <= batch_id)
    arrived = landed.agg(F.max(F.when(F.col("batch") < batch_id, F.col("arrival_day"))), F.max("arrival_day")).first()
    return tuple(-1 if day is None else max(-1, min(model.last, (day - model.first_day).days - OPEN_DAYS)) for day in arrived)


def _daily_counts(parts: DataFrame, model: DailyModel) -> DataFrame:
    """Counts of each page as one array of ``(t, views)``: one entry a day."""
    t = F.date_diff("day", F.lit(model.first_day)).alias("t")
    daily = parts.groupBy(*PAGE, t).agg(F.sum("views").alias("views")).where(F.col("t").between(0, model.last))
    return daily.groupBy(*PAGE).agg(F.collect_list(F.struct("t", "views")).alias("new"))


def _with_new_counts(spark: SparkSession, out_dir: str, model: DailyModel, batch_id: int, before: int) -> tuple[DataFrame, bool]:
    """The state before a micro-batch with its counts added, and whether any of them lie in closed days."""
    parts = f"{out_dir}/parts"
    new = _daily_counts(spark.read.parquet(f"{parts}/batch={batch_id}"), model)
    old = spark.read.schema(STATE).parquet(_state_path(out_dir, batch_id - 1)) if batch_id else spark.createDataFrame([], STATE)
    old = old.withColumn("start", F.lit(before))
    none = F.array().cast("array<struct<t: int, views: bigint>>")
    counts = F.concat(F.coalesce("counts", none), F.coalesce("new", none)).alias("counts")
    numbers = [F.coalesce(n, F.lit(0.0)).alias(n) for n in ("level", "step", "total_error")]
    pages = old.join(new, PAGE, "full").select(*PAGE, *numbers, counts, F.coalesce("start", F.lit(-1)).alias("start"))

    reopened = new.where(F.exists("new", lambda c: c["t"] <= before)).select(*PAGE)
    if reopened.isEmpty():
        return pages, False
    every = spark.read.option("basePath", parts).parquet(parts).where(F.col("batch") <= batch_id)
    again = _daily_counts(every.join(reopened, PAGE, "left_semi"), model)
    zero = [F.lit(0.0).alias(n) for n in ("level", "step", "total_error")]
    again = again.select(*PAGE, *zero, F.col("new").alias("counts"), F.lit(-1).alias("start"))
    return pages.join(reopened, PAGE, "left_anti").union(again), True


def close_all_days(spark: SparkSession, out_dir: str, model: DailyModel) -> None:
    """Closes the days still open at the end of a feed, once its job has stopped, and publishes the final forecasts."""
    batch_id = spark.read.schema("batch int").parquet(f"{out_dir}/landed").agg(F.max("batch")).first()[0]
    _, closed = _closed_days(spark, out_dir, model, batch_id)
    if closed < model.last:
        state = spark.read.schema(STATE).parquet(_state_path(out_dir, batch_id)).withColumn("start", F.lit(closed))
        _publish(advance(state, model, model.last), out_dir, model, model.last)


def page_forecasts(spark: SparkSession, out_dir: str, through: dt.date) -> DataFrame:
    """The forecasts published when the day ``through`` closed."""
    return spark.read.parquet(f"{out_dir}/forecasts/through={through}")
