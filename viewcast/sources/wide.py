"""Wide daily exports: one key column, then one numeric column per day.

Day columns are named by their date, either ``d_YYYY_MM_DD`` or an ISO date
(``YYYY-MM-DD``). The time axis is read from those names, never from a fixed length.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DAY_NAME = re.compile(r"^(?:d_)?(\d{4})[_-](\d{2})[_-](\d{2})$")


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide export stored as Parquet."""
    return spark.read.parquet(path)


def read_wide_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read a wide export from CSV with a header.

    Without ``schema`` the column types are inferred, which costs a full extra scan
    and turns an all-empty day column into a string column; pass the schema in
    production. Doubled quotes inside quoted keys are unescaped. A large file is read by
    several tasks, unless ``multi_line`` allows keys with line breaks.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def day_columns(df: DataFrame, key: str = "page", ignore: tuple[str, ...] = ("language",)) -> list[tuple[str, dt.date]]:
    """``(column name, date)`` of every day column, in date order.

    Every column but ``key`` and the derived columns in ``ignore`` must be a day.
    """
    out = []
    for name in df.columns:
        if name == key or name in ignore:
            continue
        m = _DAY_NAME.match(name)
        if m is None:
            raise ValueError(f"column {name!r} is not a day column")
        out.append((name, dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))))
    out.sort(key=lambda p: p[1])
    return out


def wide_schema(days: list[tuple[str, dt.date]], key: str = "page") -> T.StructType:
    """Schema of a wide export: string key and one double per day."""
    return T.StructType(
        [T.StructField(key, T.StringType())] + [T.StructField(name, T.DoubleType()) for name, _ in days]
    )


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def is_consecutive(days: list[tuple[str, dt.date]]) -> bool:
    return all((b[1] - a[1]).days == 1 for a, b in zip(days, days[1:]))


def day_at(days: list[tuple[str, dt.date]], t: Column) -> Column:
    """Date of 0-based day index ``t``."""
    if is_consecutive(days):
        return F.date_add(F.lit(days[0][1]), t)
    return F.element_at(F.array(*[F.lit(d) for _, d in days]), t + 1)


def to_long(wide: DataFrame, key: str = "page", value: str = "views") -> DataFrame:
    """Unpivot to ``(key, day, value)``; one row per input row and day, nulls kept.

    Day columns are cast to double first, so an all-empty column inferred as
    string unpivots together with the numeric ones.
    """
    days = day_columns(wide, key)
    cast = wide.selectExpr(_quote(key), *[f"CAST({_quote(n)} AS DOUBLE) AS {_quote(n)}" for n, _ in days])
    stacked = cast.unpivot([key], [n for n, _ in days], "day_name", value)
    day = F.to_date(F.regexp_replace(F.regexp_replace("day_name", "^d_", ""), "_", "-"))
    return stacked.select(F.col(key), day.alias("day"), F.col(value))


def fill_nulls(wide: DataFrame, value: float = 0.0, key: str = "page") -> DataFrame:
    """Zero-fills (or ``value``-fills) every day column; the key is untouched.

    Day columns are cast to double first: an all-empty column inferred from text
    is a string column, which a plain numeric fill would skip.
    """
    days = day_columns(wide, key)
    cast = wide.selectExpr(_quote(key), *[f"CAST({_quote(n)} AS DOUBLE) AS {_quote(n)}" for n, _ in days])
    return cast.na.fill(float(value), subset=[n for n, _ in days])
