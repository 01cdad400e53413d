"""Filter, aggregate and sort price bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.aggregates import (
    closing_sort_key,
    first_by_time,
    last_by_time,
    opening_sort_key,
    price_extremes,
    sum_activity,
)
from barloom.functions.clock import in_session, to_local_date, week_start
from barloom.functions.columns import ColumnOrName
from barloom.settings import SESSION_END_HOUR, SESSION_START_HOUR

DAY_KEY = ["symbol", "date_local"]

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = (*PRICE_COLUMNS, "volume")
ACTIVITY_COLUMNS = ("volume", "quote_volume", "trades")


def with_local_date(bars: DataFrame) -> DataFrame:
    """Add ``date_local``, the date on which each hourly bar opens."""
    return bars.withColumn("date_local", to_local_date("open_time_local"))


def filter_session_hours(
    bars: DataFrame,
    start_hour: int = SESSION_START_HOUR,
    end_hour: int = SESSION_END_HOUR,
) -> DataFrame:
    """Keep the bars whose local opening hour lies in ``[start_hour, end_hour)``."""
    return bars.filter(in_session("open_time_local", start_hour, end_hour))


def rollup_bars(bars: DataFrame, group_cols: Sequence[ColumnOrName]) -> DataFrame:
    """Aggregate to one bar per symbol and period, without deduplicating the input.

    ``opened`` and ``closed`` hold the sort keys of the opening and closing rows, so that
    :func:`merge_rollups` can combine results later. Spark prunes these columns if they are unused.
    """
    return bars.groupBy("symbol", *group_cols).agg(
        first_by_time("open").alias("open"),
        *price_extremes(),
        last_by_time("close").alias("close"),
        *sum_activity(*ACTIVITY_COLUMNS),
        F.max(opening_sort_key()).alias("opened"),
        F.max(closing_sort_key()).alias("closed"),
    )


def merge_rollups(rollups: DataFrame, group_cols: Sequence[ColumnOrName]) -> DataFrame:
    """Combine results of :func:`rollup_bars`, as if their rows had been rolled up together."""
    return rollups.groupBy("symbol", *group_cols).agg(
        F.max_by("open", "opened").alias("open"),
        *price_extremes(),
        F.max_by("close", "closed").alias("close"),
        *sum_activity(*ACTIVITY_COLUMNS),
        F.max("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


def daily_closes(asset_hourly: DataFrame) -> DataFrame:
    """Return ``close`` and ``coin`` from the latest row per symbol and local date."""
    return (
        with_local_date(asset_hourly)
        .groupBy(*DAY_KEY)
        .agg(last_by_time("close").alias("close"), last_by_time("coin").alias("coin"))
    )


def positive_closes(asset_hourly: DataFrame) -> DataFrame:
    """Return the daily closes that are valid prices (greater than zero)."""
    return daily_closes(asset_hourly).filter(F.col("close") > 0)


def weekly_close(daily: DataFrame) -> DataFrame:
    """Return the close of the last available date per symbol and Monday-to-Sunday week.

    ``days`` holds the week's dates and closes, at most seven. Exploding it restores the daily
    grain without a second scan of the input. Spark prunes the column if it is unused.
    """
    return daily.groupBy("symbol", week_start("date_local").alias("week_start")).agg(
        F.max_by("close", "date_local").alias("weekly_close"),
        F.collect_list(F.struct("date_local", "close")).alias("days"),
    )


def join_week_to_days(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Join daily rows to their weekly values on ``symbol`` and ``week_start``."""
    daily_with_week = daily.withColumn("week_start", week_start("date_local"))
    return daily_with_week.join(weekly, ["symbol", "week_start"])


def order_by_time(
    df: DataFrame, time_col: str, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Sort a result for export by series key, then by time.

    Ties are broken by source partition id, so even duplicates of one bar can be split across tasks.
    """
    return df.orderBy(*keys, time_col, F.spark_partition_id())
