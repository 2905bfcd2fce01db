"""Daily series built from a wide export, in two shapes.

* **Array form** ``(keys..., n_rows, values array<double>)``: one row per series.
  Built with a single hash aggregation over the day columns, so every input row is
  read once, partial sums are combined map-side (a hot key sends one partial row
  per task, not all its rows) and no unpivot or sort is needed. Numerical kernels
  take this form.
* **Long form** ``(keys..., day, t, value)``: one row per series and day, for
  window operators and reports. ``t`` counts days from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.functions.language import MODELLED_LANGUAGES, language_of
from viewcast.sources.wide import day_at, day_columns

ZERO_FILLED = "zero_filled"
PRESENT_ONLY = "present_only"
DAY_SUMS = "day_sums"


def quote(name: str) -> str:
    """Backtick-quotes a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def array_sql(template: str, columns: list[str]) -> str:
    """``array(...)`` of ``template`` applied to each column, as SQL text."""
    return "array(" + ", ".join(template.format(c=quote(c)) for c in columns) + ")"


def with_language(wide: DataFrame, key: str = "page") -> DataFrame:
    """Adds ``language``, computed once per row."""
    return wide.withColumn("language", language_of(key))


def modelled(df: DataFrame, languages: list[str] | None = None) -> DataFrame:
    """Keeps rows whose ``language`` is one of the modelled segments."""
    return df.filter(F.col("language").isin(languages or MODELLED_LANGUAGES))


def series_arrays(
    wide: DataFrame,
    by: list[str | Column],
    key: str = "page",
    how: str = ZERO_FILLED,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per group of ``by`` with the daily mean over the group's rows.

    ``how = "zero_filled"``: a day's value is the sum of its cells (NULL counts as
    0) over the group's row count, so repeated rows and empty cells both weigh in.
    ``how = "present_only"``: the mean of the non-null cells, NULL when all are null.
    ``how = "day_sums"``: the plain sum of the cells, NULL counting as 0.
    """
    days = day_columns(wide, key)
    n = F.count(F.lit(1))
    # One SQL expression for all days: a single JVM parse instead of one Python
    # call per day column.
    if how == ZERO_FILLED:
        template = "sum(coalesce(CAST({c} AS DOUBLE), 0D)) / count(1)"
    elif how == PRESENT_ONLY:
        template = "avg(CAST({c} AS DOUBLE))"
    elif how == DAY_SUMS:
        template = "sum(coalesce(CAST({c} AS DOUBLE), 0D))"
    else:
        raise ValueError(how)
    values = F.expr(array_sql(template, [c for c, _ in days]))
    aggs = [n.alias("n_rows"), values.alias("values")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return wide.groupBy(*by).agg(*aggs)


def segment_long(tagged: DataFrame, keys: list[str], key: str = "page", value: str = "value") -> DataFrame:
    """Long form ``(keys..., day, t, value)`` of the zero-filled daily mean of a
    low-cardinality grouping (such as a language).

    Each row is turned into one array, exploded and summed per ``(keys, t)``; the
    partial aggregation collapses every task's rows to at most ``groups x days``
    rows before the shuffle, whatever the input size or skew.
    """
    days = day_columns(tagged, key)
    cells = F.expr(array_sql("coalesce(CAST({c} AS DOUBLE), 0D)", [c for c, _ in days]))
    exploded = tagged.select(*keys, F.posexplode(cells).alias("t", "v"))
    means = exploded.groupBy(*keys, "t").agg((F.sum("v") / F.count(F.lit(1))).alias(value))
    return means.select(*keys, day_at(days, F.col("t")).alias("day"), F.col("t").cast("int").alias("t"), value)


def long_to_arrays(long: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Array form of a long series; each array holds one series' days in ``t`` order.

    A group holds one value per day, so its size is bounded by the time axis.
    """
    pairs = F.sort_array(F.collect_list(F.struct(F.col("t"), F.col(value).alias("v"))))
    return long.groupBy(*keys).agg(pairs.alias("pairs")).select(*keys, F.col("pairs.v").alias("values"))


def language_long(wide: DataFrame, languages: list[str] | None = None, key: str = "page", value: str = "value") -> DataFrame:
    """Long form of each modelled language's daily mean views per page record."""
    return segment_long(modelled(with_language(wide, key), languages), ["language"], key, value)


def language_series(wide: DataFrame, languages: list[str] | None = None, key: str = "page") -> DataFrame:
    """Array form of each modelled language's daily mean views per page record."""
    return long_to_arrays(language_long(wide, languages, key), ["language"])


def page_series(wide: DataFrame, key: str = "page") -> DataFrame:
    """Array form of every distinct page's daily mean over its repeated rows."""
    return series_arrays(wide, [key], key)


def explode_series(series: DataFrame, keys: list[str], wide_days, value: str = "value") -> DataFrame:
    """Long form ``(keys..., day, t, value)`` of an array-form series."""
    return series.select(*keys, F.posexplode("values").alias("t", value)).select(
        *keys, day_at(wide_days, F.col("t")).alias("day"), F.col("t").cast("int").alias("t"), F.col(value)
    )
