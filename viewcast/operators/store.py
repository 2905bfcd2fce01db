"""A long page-day store fed by successive wide exports.

The store holds one row per page and day with a value: ``page, language, day,
views, origin``, partitioned by ``month`` so a new export rewrites only the months
it covers (dynamic partition overwrite). Writes replace, never append, so reruns
do not duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions.language import language_of
from viewcast.operators.series import PRESENT_ONLY, series_arrays
from viewcast.session import written
from viewcast.sources.wide import day_at, day_columns

STORE_COLUMNS = ["page", "language", "day", "views", "origin"]
#: Rows of one month that a task sorts and writes, about.
ROWS_PER_TASK = 2_000_000


def export_values(wide: DataFrame, key: str = "page") -> DataFrame:
    """``(page, day, views)``: the mean of a page's non-null cells per day.

    Days where every row of the page is empty give no row. Repeated rows collapse
    into one value per page and day. One aggregation per page, then an explode.
    """
    days = day_columns(wide, key)
    arrays = series_arrays(wide, [key], key, how=PRESENT_ONLY)
    long = arrays.select(F.col(key).alias("page"), F.posexplode("values").alias("t", "views"))
    return long.filter(F.col("views").isNotNull()).select("page", day_at(days, F.col("t")).alias("day"), "views")


def repeated_keys(wide: DataFrame, key: str = "page") -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    counts = wide.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > 1)


def _with_store_columns(values: DataFrame, origin: str) -> DataFrame:
    return values.select(
        "page",
        language_of("page").alias("language"),
        "day",
        "views",
        F.lit(origin).alias("origin"),
    )


def dealt_by_month(rows: DataFrame) -> DataFrame:
    """Deals stored ``rows`` so that each task writes one month's, or a share of them.

    The shares grow in number with the rows, so that a task's memory does not grow with the store.
    """
    found = rows.groupBy("month").count().agg(F.count(F.lit(1)), F.max("count")).first()
    months, shares = max(1, found[0]), -(-(found[1] or 1) // ROWS_PER_TASK)
    month = F.year("month") * 12 + F.month("month")
    return rows.repartitionById(months * shares, (month * shares + F.pmod(F.xxhash64("page"), F.lit(shares))).cast("int"))


def write_store(values: DataFrame, path: str, origin: str = "first") -> None:
    """Replaces the store at ``path`` with ``values``."""
    rows = written(_with_store_columns(values, origin).withColumn("month", F.trunc("day", "month")), "store-first")
    dealt_by_month(rows).write.mode("overwrite").partitionBy("month").parquet(path)


def merge_into_store(spark, path: str, updates: DataFrame, origin: str = "next") -> None:
    """Upserts ``(page, day, views)`` rows: an update replaces the stored value of the
    same page and day; stored rows without an update stay. Only the months the
    updates touch are read and rewritten. Applying the same updates twice leaves
    the store unchanged.
    """
    new = written(_with_store_columns(updates, origin).withColumn("month", F.trunc("day", "month")), "store-updates")
    months = new.select("month").distinct()
    stored = spark.read.parquet(path)
    # Months are few (one per 30 days of data), so this semi join is broadcast-sized.
    touched = stored.join(F.broadcast(months), "month", "left_semi")
    kept = touched.join(new.select("page", "day"), ["page", "day"], "left_anti")
    merged = kept.select(*STORE_COLUMNS, "month").unionByName(new.select(*STORE_COLUMNS, "month"))
    # The result is computed from the files it replaces. Written apart first, it can be
    # read again however often a task fails, and until the end the old store stays whole.
    merged = written(merged, "store-merge")
    (
        dealt_by_month(merged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def read_store(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*STORE_COLUMNS)
