"""Aggregate tables maintained incrementally from the stream of hourly asset bars."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.aggregates import price_extremes, sum_activity
from barloom.functions.clock import epoch_hour
from barloom.models.periods import DAILY_BARS, daily_rollups, with_daily_metrics
from barloom.operators.bars import merge_rollups
from barloom.operators.intervals import merge_intervals
from barloom.sources.tables import (
    Table,
    utc_month_partitions,
    year_month_partitions,
    double_columns,
)
from barloom.streaming.board import AverageBoard
from barloom.streaming.runner import RANK_TYPE, LiveTable

# A new run starts when a market's consecutive bars open further apart than this.
MAX_FEED_GAP = timedelta(minutes=90)

# The daily mart. Each day stores the sort keys of its open and close, so late rows can update them.
LIVE_DAILY_BARS = LiveTable(
    Table(
        "live",
        "daily_bars",
        {**DAILY_BARS.columns, "opened": RANK_TYPE, "closed": RANK_TYPE},
        spread_by=("year", "month"),
        sort_by=DAILY_BARS.sort_by,
        partition_by=year_month_partitions("date_local"),
    ),
    summarize=lambda bars: with_daily_metrics(daily_rollups(bars)),
    merge=lambda daily_bars: with_daily_metrics(
        merge_rollups(daily_bars, ["date_local"])
    ),
)


def _merge_turnover(windows: DataFrame) -> DataFrame:
    return windows.groupBy("coin", "window_start").agg(
        *sum_activity("row_count", "trades", "quote_volume"), *price_extremes()
    )


def _summarize_turnover(bars: DataFrame) -> DataFrame:
    window_start = F.window("open_time_utc", "24 hours", "6 hours")["start"]
    return _merge_turnover(
        bars.withColumns({"window_start": window_start, "row_count": F.lit(1)})
    )


# Each coin's trading activity and price range over 24-hour windows with a six-hour slide.
LIVE_TURNOVER = LiveTable(
    Table(
        "live",
        "rolling_turnover",
        {
            "coin": "string",
            "window_start": "timestamp",
            "row_count": "bigint",
            "trades": "bigint",
            **double_columns(["quote_volume", "high", "low"]),
        },
        spread_by=("year", "month"),
        sort_by=("coin", "window_start"),
        partition_by=utc_month_partitions("window_start"),
    ),
    summarize=_summarize_turnover,
    merge=_merge_turnover,
)


def _merge_runs(runs: DataFrame, *within: str) -> DataFrame:
    group_keys = ["symbol", *within]
    max_gap = F.lit(MAX_FEED_GAP)
    aggregations = sum_activity("row_count")
    return merge_intervals(
        runs, group_keys, "first_open", "last_open", max_gap, *aggregations
    )


def _merge_runs_by_month(runs: DataFrame) -> DataFrame:
    partition_columns = LIVE_FEED_RUNS.table.partition_columns()
    return _merge_runs(runs.withColumns(partition_columns), *partition_columns)


def _summarize_runs(bars: DataFrame) -> DataFrame:
    """Group bars into contiguous runs within each month.

    A symbol's bars in the same hour always share a run, so they are pre-aggregated by hour.
    """
    hourly_intervals = bars.groupBy(
        "symbol", epoch_hour("open_time_utc").alias("hour")
    ).agg(
        F.min("open_time_utc").alias("first_open"),
        F.max("open_time_utc").alias("last_open"),
        F.count("*").alias("row_count"),
    )
    return _merge_runs_by_month(hourly_intervals)


# Each market's contiguous runs of bars. A late bar may merge two runs of any age, so runs are
# stored split at month boundaries: a bar then changes only its own monthly partition.
LIVE_FEED_RUNS = LiveTable(
    Table(
        "live",
        "feed_runs",
        {
            "symbol": "string",
            "first_open": "timestamp",
            "last_open": "timestamp",
            "row_count": "bigint",
        },
        spread_by=("year", "month"),
        sort_by=("symbol", "first_open"),
        partition_by=utc_month_partitions("first_open"),
    ),
    summarize=_summarize_runs,
    merge=_merge_runs_by_month,
    stitch=_merge_runs,
)

LIVE_AVERAGE_BOARD = AverageBoard()

LIVE_TABLES = (LIVE_DAILY_BARS, LIVE_TURNOVER, LIVE_AVERAGE_BOARD, LIVE_FEED_RUNS)
