"""Time intervals in which a market's feed has no gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_hour

_BLOCK_HOURS = 64


def covered_hour_intervals(asset_hourly: DataFrame) -> DataFrame:
    """Return the UTC hours with data for each symbol, as ``first_hour`` to ``last_hour`` intervals.

    Hours are packed into 64-bit masks before the shuffle, so it carries one value per symbol and
    64-hour block regardless of the row count. Intervals never overlap, but may be adjacent.
    """
    hours = asset_hourly.select("symbol", epoch_hour("open_time_utc").alias("hour"))
    bit_index = F.pmod("hour", F.lit(_BLOCK_HOURS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
    blocks = hours.groupBy("symbol", (F.col("hour") - bit_index).alias("base")).agg(
        F.bit_or(bit).alias("mask")
    )

    def find_set_bits(mask: Column) -> Column:
        bit_indices = F.sequence(F.lit(0), F.lit(_BLOCK_HOURS - 1))
        return F.filter(bit_indices, lambda index: F.bit_get(mask, index) == 1)

    mask = F.col("mask")
    bounds = F.arrays_zip(
        find_set_bits(mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))),
        find_set_bits(mask.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(mask, 1)))),
    )
    return blocks.select(
        "symbol", "base", F.inline(bounds).alias("first", "last")
    ).select(
        "symbol",
        (F.col("base") + F.col("first")).alias("first_hour"),
        (F.col("base") + F.col("last")).alias("last_hour"),
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
    *aggregates: Column,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    All intervals for a key are sorted in one task, so pre-aggregate them by time bucket.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("is_break", F.col(start_col) > prev_max_end + max_gap)
        .withColumn("run", F.count_if("is_break").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates,
        )
        .drop("run")
    )
