"""Rounding, returns and ratios. Division by zero returns null instead of raising."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnOrName, as_column
from barloom.settings import RATIO_PLACES

_GUARD_DIGITS = 5


def round_half_away(value: ColumnOrName, places: int) -> Column:
    """Round a double, with ties rounded away from zero.

    The value is first rounded with five guard digits. This absorbs floating-point summation
    error, so ties round the same way regardless of partitioning. Values too large for a decimal
    have no fractional part and are returned unchanged.
    """
    value = as_column(value)
    decimal_value = value.try_cast(f"decimal(38, {places + _GUARD_DIGITS})")
    return F.coalesce(F.round(decimal_value, places).cast("double"), value)


def percent_change(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the unrounded percentage change from ``start`` to ``end``."""
    start = as_column(start)
    return F.try_divide(as_column(end) - start, start) * 100


def return_pct(open_price: ColumnOrName, close_price: ColumnOrName) -> Column:
    """Compute a bar's open-to-close return in percent, rounded to ``RATIO_PLACES``."""
    return round_half_away(percent_change(open_price, close_price), RATIO_PLACES)


def ratio_to_baseline(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return ``value / baseline`` rounded to ``RATIO_PLACES``; null unless ``baseline > 0``."""
    ratio = F.when(as_column(baseline) > 0, F.try_divide(value, baseline))
    return round_half_away(ratio, RATIO_PLACES)


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Null values stay null, and null bounds are ignored."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def all_positive(*values: ColumnOrName) -> Column:
    """Check whether every value is non-null and greater than zero."""
    return reduce(operator.and_, [as_column(value) > 0 for value in values])
