"""Staging views that expose unfiltered raw rows with the column names used by the marts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.operators.bars import OHLCV
from barloom.sources.tables import (
    ASSET_HOURLY,
    ASSET_MEASURES,
    EQUITY_DAILY,
    EQUITY_HOURLY,
    Table,
)


@dataclass(frozen=True)
class StagingView:
    """A projection of a raw table, defined in SQL so that it can be persisted in a catalog."""

    name: str
    source: Table
    columns: tuple[str, ...]


_EQUITY_MEASURES = tuple(f"{name} AS equity_{name}" for name in OHLCV)
_CALENDAR_COLUMNS = [
    f"bigint({part}(open_time_local)) AS {part}" for part in ("year", "month", "hour")
]

_ASSET_HOURLY = StagingView(
    "stage_asset_hourly",
    ASSET_HOURLY,
    (
        "symbol",
        "coin",
        "open_time_local",
        "close_time_local",
        *ASSET_MEASURES,
        "load_datetime_local",
        "date(open_time_local) AS date_local",
        *_CALENDAR_COLUMNS,
        "open_time_utc",
        "close_time_utc",
    ),
)
_EQUITY_DAILY = StagingView(
    "stage_equity_daily", EQUITY_DAILY, ("symbol", "date_local", *_EQUITY_MEASURES)
)
_EQUITY_HOURLY = StagingView(
    "stage_equity_hourly",
    EQUITY_HOURLY,
    ("symbol", "open_time_local", *_EQUITY_MEASURES, "open_time_utc"),
)

STAGING_VIEWS = (_ASSET_HOURLY, _EQUITY_DAILY, _EQUITY_HOURLY)


def stage_asset_hourly(asset_hourly: DataFrame) -> DataFrame:
    """Stage hourly asset bars, adding the local date, year, month and hour of the open time."""
    return asset_hourly.selectExpr(*_ASSET_HOURLY.columns)


def stage_equity_daily(equity_daily: DataFrame) -> DataFrame:
    """Stage daily equity bars, prefixing their measures with ``equity_``."""
    return equity_daily.selectExpr(*_EQUITY_DAILY.columns)


def stage_equity_hourly(equity_hourly: DataFrame) -> DataFrame:
    """Stage hourly equity bars, prefixing their measures with ``equity_``."""
    return equity_hourly.selectExpr(*_EQUITY_HOURLY.columns)
