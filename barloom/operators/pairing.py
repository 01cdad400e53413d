"""Joins between equities and their paired markets.

The large joins use both asset and time as the join key, so even a market paired with a third of
all equities is distributed across all tasks. With ``sifted``, a join first scans only its keys to
build a Bloom filter, which drops most unmatched rows before the shuffle. The result is the same.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import to_local_date
from barloom.operators.sieve import split_by_bloom_filter
from barloom.operators.skew import BROADCAST_BYTES, fits_broadcast, join_aggregate

PAIR_KEY = ["asset_symbol", "equity_symbol"]

Alignment = Literal["exact", "hour"]


def distinct_pairs(symbol_pairs: DataFrame) -> DataFrame:
    """Drop nulls and duplicates from the manually maintained pair list."""
    return symbol_pairs.select(*PAIR_KEY).dropna().distinct()


def with_pairs(equity: DataFrame, symbol_pairs: DataFrame) -> DataFrame:
    """Join each equity row to the pair list, producing one row per paired market."""
    renamed = equity.withColumnRenamed("symbol", "equity_symbol")
    return renamed.join(distinct_pairs(symbol_pairs), "equity_symbol")


def prefilter_paired_markets(
    asset: DataFrame, symbol_pairs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Drop bars of unpaired markets with a broadcast semi join, if the pair list is small enough.

    The pair list grows with the number of equities, so its size is checked before broadcasting.
    If it is too large, the bars are returned unfiltered and the downstream pair join drops them.
    """
    markets = symbol_pairs.select(F.col("asset_symbol").alias("symbol"))
    if not fits_broadcast(markets, broadcast_bytes):
        return asset
    return asset.join(F.broadcast(markets), "symbol", "left_semi")


def join_on_date(
    equity: DataFrame, asset: DataFrame, symbol_pairs: DataFrame, sifted: bool = False
) -> DataFrame:
    """Inner join each pair's rows on local date, which excludes weekends and holidays."""
    paired = with_pairs(equity, symbol_pairs)
    asset = asset.withColumnRenamed("symbol", "asset_symbol")
    if sifted:
        paired = split_by_bloom_filter(
            paired, asset, _market_month_keys("date_local")
        ).candidates
    return join_aggregate(paired, asset, ["asset_symbol", "date_local"])


def join_on_bar_time(
    equity: DataFrame,
    asset: DataFrame,
    symbol_pairs: DataFrame,
    align: Alignment = "exact",
    sifted: bool = False,
) -> DataFrame:
    """Join each pair's hourly rows, keeping the equity's ``open_time_local``.

    ``"exact"`` requires equal open times. ``"hour"`` requires the same date and clock hour, so an
    equity bar at 09:30 matches the asset bar at 09:00.
    """
    open_time = F.col("open_time_local")
    time_keys = {
        "exact": open_time,
        "hour": F.unix_date(to_local_date(open_time)) * 24 + F.hour(open_time),
    }
    if align not in time_keys:
        raise ValueError(f"align must be one of {sorted(time_keys)}, not {align!r}")
    paired = with_pairs(equity.withColumn("slot", time_keys[align]), symbol_pairs)
    asset = asset.withColumn("slot", time_keys[align]).withColumnRenamed(
        "symbol", "asset_symbol"
    )
    if sifted:
        bloom_keys = _market_month_keys("open_time_local") + (
            [F.minute(open_time)] if align == "exact" else []
        )
        paired, asset = (
            split_by_bloom_filter(paired, asset, bloom_keys).candidates,
            split_by_bloom_filter(asset, paired, bloom_keys).candidates,
        )
    return paired.join(asset.drop("open_time_local"), ["asset_symbol", "slot"]).drop(
        "slot"
    )


def filter_trading_days(
    asset: DataFrame, equity_daily: DataFrame, symbol_pairs: DataFrame
) -> DataFrame:
    """Filter asset rows to dates on which at least one paired equity has a daily bar."""
    equity_days = equity_daily.select("symbol", "date_local").distinct()
    calendar = with_pairs(equity_days, symbol_pairs).select(
        F.col("asset_symbol").alias("symbol"), "date_local"
    )
    return asset.join(calendar, ["symbol", "date_local"], "left_semi").select(
        *asset.columns
    )


def _market_month_keys(time_col: str) -> list[Column]:
    return [F.col("asset_symbol"), F.trunc(to_local_date(time_col), "month")]
