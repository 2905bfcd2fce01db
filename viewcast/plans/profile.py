"""Profiling of the wide export: shape, types, nulls and repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewcast.operators.series import quote
from viewcast.plans.common import hourly_views, output_dir, wide_views
from viewcast.sources.wide import fill_nulls, read_wide_csv, to_long as unpivot_days


def column_types_frame(df: DataFrame) -> DataFrame:
    """``(position, column, data_type)`` from the schema; no data is read."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("column", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_types_frame(wide_views(spark, data_dir))


COLUMN_TYPES_SQL = """
SELECT column_index::INTEGER AS position, column_name AS "column",
  CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
    WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
FROM duckdb_columns() WHERE table_name = 'wide_views'"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count (a metadata-only count on Parquet) and column count."""
    wide = wide_views(spark, data_dir)
    return wide.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(wide.columns)).cast("int").alias("n_columns"))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE wide_views))::INTEGER AS n_columns FROM wide_views"


def null_counts_frame(df: DataFrame) -> DataFrame:
    """Nulls per column in one aggregation pass, unpivoted to ``(column, nulls)``."""
    names = df.columns
    agg = df.selectExpr(*[f"count_if({quote(c)} IS NULL) AS {quote('n' + str(i))}" for i, c in enumerate(names)])
    pairs = ", ".join(f"named_struct('column', {_sql_str(c)}, 'nulls', {quote('n' + str(i))})" for i, c in enumerate(names))
    return agg.selectExpr(f"inline(array({pairs}))")


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells of every column before any zero fill; NaN is not null."""
    return null_counts_frame(wide_views(spark, data_dir))


NULL_COUNTS_SQL = """
SELECT col AS "column", count(*) FILTER (WHERE v IS NULL) AS nulls
FROM (FROM (SELECT page AS page_key, * EXCLUDE (page) FROM wide_views)
      UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (page_key)))))
GROUP BY col
UNION ALL SELECT 'page', count(*) FILTER (WHERE page IS NULL) FROM wide_views
"""


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact page key; nothing is removed."""
    return wide_views(spark, data_dir).groupBy("page").agg(F.count(F.lit(1)).alias("rows"))


KEY_COUNTS_SQL = "SELECT page, count(*) AS rows FROM wide_views GROUP BY page"


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` feed records in record-id order (a top-k, not a full sort)."""
    return hourly_views(spark, data_dir).orderBy("rec_id").limit(n)


PREVIEW_SQL = "SELECT * FROM hourly_views ORDER BY rec_id LIMIT 5"


def wide_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types, nulls per column and table figures, with repeated keys reported.

    The Parquet schema is taken as stored. Table figures come from one scalar
    subquery over the key column only, so no join with a one-row table is needed.
    """
    wide = wide_views(spark, data_dir)
    keys = wide.groupBy("page").agg(F.count(F.lit(1)).alias("rows"))
    figures = keys.agg(
        F.struct(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        )
    ).scalar()
    profile = column_types_frame(wide).join(null_counts_frame(wide), "column")
    return profile.select(
        "position",
        "column",
        "data_type",
        "nulls",
        figures["n_rows"].alias("n_rows"),
        F.lit(len(wide.columns)).cast("int").alias("n_columns"),
        figures["distinct_keys"].alias("distinct_keys"),
        figures["repeated_keys"].alias("repeated_keys"),
    )


def to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per export row and day; nulls kept, nothing removed."""
    return unpivot_days(wide_views(spark, data_dir))


TO_LONG_SQL = """
SELECT page, strptime(substr(col, 3), '%Y_%m_%d')::DATE AS day, views::DOUBLE AS views
FROM wide_views UNPIVOT INCLUDE NULLS (views FOR col IN (COLUMNS(* EXCLUDE (page))))
"""


def read_wide_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip through comma-separated text with inferred types, then zero fill.

    The export is written as CSV into the session's output folder, read back with
    type inference and every numeric column is zero-filled; an all-empty day
    column is inferred as string and cast to double first so it is filled too.
    """
    path = output_dir(spark, "read_wide_csv_inferred", data_dir)
    writer = wide_views(spark, data_dir).write.mode("overwrite").option("header", True).option("escape", '"')
    # By default the writer trims values, which would merge keys that differ in white space only.
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return fill_nulls(read_wide_csv(spark, path))

