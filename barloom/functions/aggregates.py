"""Aggregates for resampling bars to a coarser grain.

Each uses a fixed-size buffer, so Spark partially aggregates before the shuffle and a skewed group
costs no more than any other. Bars are ordered by UTC instant, because 01:00 local time occurs
twice when daylight saving time (DST) ends.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnOrName


def opening_sort_key(
    time_col: ColumnOrName = "open_time_utc",
    version_col: ColumnOrName = "load_datetime_local",
) -> Column:
    """Return a sort key that is greatest for the latest version of the earliest bar."""
    return F.struct((-F.unix_micros(time_col)).alias("time"), version_col)


def closing_sort_key(
    time_col: ColumnOrName = "open_time_utc",
    version_col: ColumnOrName = "load_datetime_local",
) -> Column:
    """Return a sort key that is greatest for the latest version of the latest bar."""
    return F.struct(F.unix_micros(time_col).alias("time"), version_col)


def first_by_time(
    value: ColumnOrName,
    time_col: ColumnOrName = "open_time_utc",
    version_col: ColumnOrName = "load_datetime_local",
) -> Column:
    """Return the value from the latest version of the group's earliest bar, even if null."""
    return F.max_by(value, opening_sort_key(time_col, version_col))


def last_by_time(
    value: ColumnOrName,
    time_col: ColumnOrName = "open_time_utc",
    version_col: ColumnOrName = "load_datetime_local",
) -> Column:
    """Return the value from the latest version of the group's latest bar, even if null."""
    return F.max_by(value, closing_sort_key(time_col, version_col))


def price_extremes(high_col: str = "high", low_col: str = "low") -> list[Column]:
    """Return the maximum high and minimum low, keeping the input column names."""
    return [F.max(high_col).alias(high_col), F.min(low_col).alias(low_col)]


def sum_activity(*column_names: str) -> list[Column]:
    """Return the sum of each column, keeping the input column names."""
    return [F.sum(name).alias(name) for name in column_names]
