"""Circulating supply and market cap derived from an issuance schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.issuance import (
    DEFAULT_SCHEDULE,
    IssuanceSchedule,
    circulating_supply,
    estimated_block_height,
    market_cap,
)
from barloom.functions.numbers import round_half_away
from barloom.operators.skew import broadcast_if_small
from barloom.settings import MONEY_PLACES
from barloom.sources.tables import Table, double_columns

MODELLED_MARKET_CAP = Table(
    "marts",
    "modelled_market_cap",
    {
        "symbol": "string",
        "date_local": "date",
        **double_columns(["price_usd", "circulating_supply", "market_cap_usd"]),
    },
    spread_by=("symbol",),
    sort_by=("symbol", "date_local"),
)


def modelled_market_cap(
    daily: DataFrame, schedule: IssuanceSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Compute daily supply and market cap using a single schedule for all markets."""
    return _with_supply(daily, schedule).select(*MODELLED_MARKET_CAP.columns)


def scheduled_market_cap(
    daily_closes: DataFrame, coin_schedules: DataFrame
) -> DataFrame:
    """Compute daily supply and market cap from each coin's schedule, or null if it has none."""
    joined = daily_closes.join(broadcast_if_small(coin_schedules), "coin", "left")
    return _with_supply(joined, IssuanceSchedule.from_columns()).select(
        "symbol",
        "date_local",
        "coin",
        "price_usd",
        "block_height",
        "circulating_supply",
        "market_cap_usd",
    )


def _with_supply(daily: DataFrame, schedule: IssuanceSchedule) -> DataFrame:
    return (
        daily.withColumn("block_height", estimated_block_height("date_local", schedule))
        .withColumn("supply", circulating_supply("block_height", schedule))
        .withColumns(
            {
                "price_usd": F.col("close"),
                "circulating_supply": round_half_away("supply", MONEY_PLACES),
                "market_cap_usd": market_cap("supply", "close"),
            }
        )
    )
