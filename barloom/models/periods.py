"""Aggregate each market's bars by local day, week, month and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import enclosing_periods
from barloom.functions.numbers import return_pct
from barloom.operators.bars import (
    ACTIVITY_COLUMNS,
    OHLCV,
    PRICE_COLUMNS,
    merge_rollups,
    rollup_bars,
    with_local_date,
)
from barloom.sources.tables import Table, double_columns

DAILY_BARS = Table(
    "marts",
    "daily_bars",
    {
        "symbol": "string",
        "date_local": "date",
        "year": "bigint",
        "month": "bigint",
        **double_columns(OHLCV),
        "quote_volume": "double",
        "trades": "bigint",
        "daily_return_pct": "double",
    },
    spread_by=("year", "symbol"),
    sort_by=("symbol", "date_local"),
    partition_by={"year": "year(date_local)"},
)


def daily_bars(asset_hourly: DataFrame) -> DataFrame:
    """Build a bar and open-to-close return per market and local date, including partial days."""
    return with_daily_metrics(daily_rollups(asset_hourly)).select(*DAILY_BARS.columns)


def daily_rollups(asset_hourly: DataFrame) -> DataFrame:
    """Aggregate hourly bars into mergeable daily rollups."""
    return rollup_bars(with_local_date(asset_hourly), ["date_local"])


def with_daily_metrics(rollups: DataFrame) -> DataFrame:
    """Add the daily mart's derived year, month and return columns to fully merged rollups."""
    return rollups.withColumns(
        {
            "year": F.year("date_local").cast("long"),
            "month": F.month("date_local").cast("long"),
            "daily_return_pct": return_pct("open", "close"),
        }
    )


def period_bars(
    asset_hourly: DataFrame, grains: tuple[str, ...] = ("week", "month", "year")
) -> DataFrame:
    """Compute bars and returns at several grains from a single daily rollup."""
    daily = daily_rollups(asset_hourly).select(
        "*", enclosing_periods("date_local", grains)
    )
    return merge_rollups(daily, ["grain", "period_start"]).select(
        "symbol",
        "grain",
        "period_start",
        *PRICE_COLUMNS,
        *ACTIVITY_COLUMNS,
        return_pct("open", "close").alias("return_pct"),
    )
