"""Window operators over long-form series ``(keys..., day, t, value)``.

All windows are partitioned by the series keys and ordered by ``t``, so Catalyst
plans one exchange and one sort for any chain of them. Row frames assume a gap-free
series (one row per key and day), which the series builders guarantee.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordered(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("t")


def _complete(keys: list[str], window: int) -> Column:
    """True once ``window`` rows of the series have been seen: a running counter,
    cheaper than counting inside the sliding frame. Series here hold no NULLs."""
    return F.row_number().over(_ordered(keys)) >= window


def rolling_mean(col: str, keys: list[str], window: int = 22) -> Column:
    """Trailing mean over ``t-window+1 .. t``; NULL until the window is complete."""
    frame = _ordered(keys).rowsBetween(-(window - 1), 0)
    return F.when(_complete(keys, window), F.avg(col).over(frame))


def rolling_std(col: str, keys: list[str], window: int = 12) -> Column:
    """Trailing sample standard deviation (divisor n - 1); NULL until complete."""
    frame = _ordered(keys).rowsBetween(-(window - 1), 0)
    return F.when(_complete(keys, window), F.stddev_samp(col).over(frame))


def difference(col: str, keys: list[str]) -> Column:
    """``x_t - x_(t-1)``; NULL at the first day."""
    return F.col(col) - F.lag(col).over(_ordered(keys))


def log_of(col: str | Column, offset: float = 0.0) -> Column:
    """``ln(x + offset)``; NULL when the argument is not positive."""
    c = (F.col(col) if isinstance(col, str) else col) + F.lit(float(offset))
    return F.when(c > 0, F.log(c))


def log_difference(col: str, keys: list[str], offset: float = 0.0) -> Column:
    """``ln(x_t + offset) - ln(x_(t-1) + offset)``; NULL where either log is undefined."""
    lg = log_of(col, offset)
    return lg - F.lag(lg).over(_ordered(keys))


def holdout_split(keys: list[str], test_size: int = 100) -> Column:
    """``'test'`` for the last ``test_size`` days of each series, else ``'train'``."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    pos = F.row_number().over(_ordered(keys))
    return F.when(pos > n - test_size, F.lit("test")).otherwise(F.lit("train"))


def drop_undefined(df: DataFrame, col: str) -> DataFrame:
    """Drops rows where ``col`` is NULL or NaN; keeps the original ``t``."""
    return df.filter(F.col(col).isNotNull() & ~F.isnan(col))


def exp_back(col: str | Column, offset: float = 0.0) -> Column:
    """``exp(x) - offset``: returns a log-scale value to the view scale."""
    c = F.col(col) if isinstance(col, str) else col
    return F.exp(c) - F.lit(float(offset))


def percentage_error(actual: str | Column, forecast: str | Column) -> Column:
    """``100 * |forecast - actual| / actual``; NULL when actual is 0 or either is NULL."""
    a = F.col(actual) if isinstance(actual, str) else actual
    f = F.col(forecast) if isinstance(forecast, str) else forecast
    return F.when(a != 0, F.lit(100.0) * F.abs(f - a) / a)
