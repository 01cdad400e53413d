"""Window helpers for series with at most one row per day.

Such a series has at most 366 rows per year, regardless of how many hourly rows its symbol has, so
one window partition per series is safe. For longer series see :mod:`barloom.operators.chunked`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnOrName

_SYMBOL_KEY = ("symbol",)


def series_window(keys: Sequence[str] = _SYMBOL_KEY) -> WindowSpec:
    """Return a window over all rows in each series."""
    return Window.partitionBy(*keys)


def date_ordered_window(keys: Sequence[str] = _SYMBOL_KEY) -> WindowSpec:
    """Return a date-ordered window per series. Aggregates over it are cumulative."""
    return Window.partitionBy(*keys).orderBy("date_local")


def trailing_rows_window(
    size: int, order_col: str, keys: Sequence[str] = _SYMBOL_KEY
) -> WindowSpec:
    """Return a window over the current row and up to ``size - 1`` preceding rows.

    The frame is row-based, so missing periods extend the time range it covers.
    """
    return Window.partitionBy(*keys).orderBy(order_col).rowsBetween(1 - size, 0)


def day_range_window(
    start: int, end: int, keys: Sequence[str] = _SYMBOL_KEY
) -> WindowSpec:
    """Return a window from ``start`` to ``end`` calendar days relative to the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("date_local"))
        .rangeBetween(start, end)
    )


def value_at_day_offset(
    value: ColumnOrName, days: int, keys: Sequence[str] = _SYMBOL_KEY
) -> Column:
    """Return the value exactly ``days`` later (earlier if negative), or null if there is no row."""
    return F.max(value).over(day_range_window(days, days, keys))


def rolling_mean(
    value: ColumnOrName, size: int, order_col: str, keys: Sequence[str] = _SYMBOL_KEY
) -> Column:
    """Compute the simple moving average of the non-null values in the last ``size`` rows."""
    return F.avg(value).over(trailing_rows_window(size, order_col, keys))


def rolling_count(
    size: int, order_col: str, keys: Sequence[str] = _SYMBOL_KEY
) -> Column:
    """Count the rows in the trailing window. A count below ``size`` marks the warm-up period."""
    return F.count("*").over(trailing_rows_window(size, order_col, keys))
