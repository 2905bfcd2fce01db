"""Shared loaders and SQL fragments for the query plans.

Each plan function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
as ``<name>.parquet``, and returns a DataFrame without running it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.session import checkpoint_dir, default_partitions

#: Pages whose models one task fits: about a minute of work.
PAGES_PER_TASK = 500


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def wide_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "wide_views")


def wide_views_next(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "wide_views_next")


def hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "hourly_views")


def page_tasks(wide: DataFrame, pages_per_task: int = PAGES_PER_TASK) -> int:
    """Tasks for a model per page: they grow with the pages, from the shuffle setting up.

    Reads the key column once to estimate the number of pages.
    """
    pages = wide.agg(F.approx_count_distinct("page")).first()[0]
    return max(default_partitions(wide.sparkSession), -(-pages // pages_per_task))


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder for the tables a job writes, keyed by job and input.

    It lies in the session's checkpoint folder when one is set (shared storage on a
    cluster), else in the session's warehouse folder.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/viewcast/{job}/{tag}"


# DuckDB fragments shared by the SQL statements that state what the plans return.
SQL_LANGUAGE = "coalesce(nullif(regexp_extract(page, '(?s)([a-z]{2}).wikipedia.org', 1), ''), 'no_lang')"
SQL_MODELLED = "('en', 'fr', 'zh', 'de', 'es', 'ja', 'ru', 'no_lang')"
SQL_DAY = "strptime(substr(col, 3), '%Y_%m_%d')::DATE"
