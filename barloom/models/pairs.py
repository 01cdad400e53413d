"""Marts that join equity and asset bars at daily, hourly and trading-session grain.

The equity inputs are the staging views, whose measures are prefixed by ``equity_``. For
``sifted``, see :mod:`barloom.operators.pairing`.
"""

from pyspark.sql import DataFrame

from barloom.functions.numbers import return_pct
from barloom.models.periods import daily_rollups
from barloom.operators.bars import OHLCV, PRICE_COLUMNS, filter_session_hours
from barloom.operators.conform import prefix_columns
from barloom.operators.pairing import (
    PAIR_KEY,
    Alignment,
    join_on_bar_time,
    join_on_date,
)
from barloom.settings import SESSION_END_HOUR, SESSION_START_HOUR
from barloom.sources.tables import Table, double_columns

_SYMBOL_FIELDS = {"asset_symbol": "string", "equity_symbol": "string"}
_ASSET_BAR_FIELDS = double_columns(OHLCV, "asset_")
_EQUITY_BAR_FIELDS = {
    **double_columns(PRICE_COLUMNS, "equity_"),
    "equity_volume": "bigint",
}

PAIR_DAILY = Table(
    "marts",
    "pair_daily",
    {
        **_SYMBOL_FIELDS,
        "date_local": "date",
        **_ASSET_BAR_FIELDS,
        "asset_daily_return_pct": "double",
        **_EQUITY_BAR_FIELDS,
        "equity_daily_return_pct": "double",
    },
    spread_by=tuple(PAIR_KEY),
    sort_by=(*PAIR_KEY, "date_local"),
)

PAIR_HOURLY = Table(
    "marts",
    "pair_hourly",
    {
        **_SYMBOL_FIELDS,
        "open_time_local": "timestamp_ntz",
        **_ASSET_BAR_FIELDS,
        **_EQUITY_BAR_FIELDS,
    },
    spread_by=tuple(PAIR_KEY),
    sort_by=(*PAIR_KEY, "open_time_local"),
)

PAIR_SESSION = Table(
    "marts",
    "pair_session",
    {
        **_SYMBOL_FIELDS,
        "date_local": "date",
        **_EQUITY_BAR_FIELDS,
        "equity_return_pct": "double",
        **_ASSET_BAR_FIELDS,
        "asset_return_pct": "double",
    },
    spread_by=tuple(PAIR_KEY),
    sort_by=(*PAIR_KEY, "date_local"),
)


def pair_daily(
    asset_daily: DataFrame,
    staged_equity: DataFrame,
    symbol_pairs: DataFrame,
    sifted: bool = False,
) -> DataFrame:
    """Inner-join the asset's 24-hour bars to the equity's daily bars on date."""
    return join_on_date(
        _with_equity_return(staged_equity, "equity_daily_return_pct"),
        _prepare_asset_bars(asset_daily, "asset_daily_return_pct"),
        symbol_pairs,
        sifted,
    ).select(*PAIR_DAILY.columns)


def pair_hourly(
    asset_hourly: DataFrame,
    staged_equity: DataFrame,
    symbol_pairs: DataFrame,
    align: Alignment = "exact",
    sifted: bool = False,
) -> DataFrame:
    """Join hourly asset and equity bars. Duplicate rows on either side fan out the join."""
    asset_bars = asset_hourly.select("symbol", "open_time_local", *OHLCV)
    return join_on_bar_time(
        staged_equity,
        prefix_columns(asset_bars, "asset_", OHLCV),
        symbol_pairs,
        align,
        sifted,
    ).select(*PAIR_HOURLY.columns)


def pair_session(
    asset_hourly: DataFrame,
    staged_equity: DataFrame,
    symbol_pairs: DataFrame,
    start_hour: int = SESSION_START_HOUR,
    end_hour: int = SESSION_END_HOUR,
    sifted: bool = False,
) -> DataFrame:
    """Join trading-session asset bars to daily equity bars, so both returns cover the same window.

    Hourly bars are aggregated before the join, which then drops dates without an equity bar.
    Early closes are not detected and are treated as full sessions.
    """
    session_bars = daily_rollups(
        filter_session_hours(asset_hourly, start_hour, end_hour)
    )
    return join_on_date(
        _with_equity_return(staged_equity, "equity_return_pct"),
        _prepare_asset_bars(session_bars, "asset_return_pct"),
        symbol_pairs,
        sifted,
    ).select(*PAIR_SESSION.columns)


def _prepare_asset_bars(asset_daily: DataFrame, return_col: str) -> DataFrame:
    bars = asset_daily.select(
        "symbol", "date_local", *OHLCV, return_pct("open", "close").alias(return_col)
    )
    return prefix_columns(bars, "asset_", OHLCV)


def _with_equity_return(staged_equity: DataFrame, return_col: str) -> DataFrame:
    return staged_equity.withColumn(
        return_col, return_pct("equity_open", "equity_close")
    )
