"""Coin-level aggregates across all markets that trade each coin.

Bars can be heavily skewed toward one coin. Coin is therefore only used as an aggregation key or
together with a time column; no window over bars is partitioned by coin alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import (
    enclosing_periods,
    epoch_hour,
    hour_start,
    to_local_date,
)
from barloom.functions.numbers import all_positive, percent_change
from barloom.operators.median import group_with_median
from barloom.operators.skew import join_aggregate
from barloom.operators.versions import current_bars, positive_price_bars
from barloom.sources.tables import Table
from barloom.storage import materialize

ACTIVITY_SKETCHES = Table(
    "marts",
    "daily_activity_sketches",
    {
        "date_local": "date",
        "row_count": "bigint",
        "markets": "binary",
        "coins": "binary",
    },
    spread_by=("date_local",),
    sort_by=("date_local",),
)

# A sketch retains about 2 ** 14 hashes: exact up to that cardinality, then typically within 0.8%.
_SKETCH_LG_CONFIG_K = 14

_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def hour_of_week_profile(asset_hourly: DataFrame) -> DataFrame:
    """Aggregate each coin's trades and returns by local weekday (1 is Monday) and hour."""
    hourly_return = percent_change("open", "close")
    grouped_bars = positive_price_bars(asset_hourly).groupBy(
        "coin",
        (F.weekday("open_time_local") + 1).cast("long").alias("weekday"),
        F.hour("open_time_local").cast("long").alias("hour"),
    )
    return grouped_bars.agg(
        F.count("*").alias("bars"),
        F.sum("trades").alias("trades"),
        F.avg(hourly_return).alias("mean_return_pct"),
        F.avg(F.abs(hourly_return)).alias("mean_abs_return_pct"),
    ).withColumn(
        "trades_share",
        F.try_divide("trades", F.sum("trades").over(Window.partitionBy("coin"))),
    )


def coin_composite_hourly(asset_hourly: DataFrame) -> DataFrame:
    """Compute the composite price and highest-volume market per coin and UTC hour."""
    bars = (
        current_bars(asset_hourly)
        .filter(all_positive("close", "volume"))
        .withColumn("hour_start", hour_start(epoch_hour("open_time_utc")))
        .select("coin", "hour_start", "symbol", "close", "volume")
    )
    composite = group_with_median(
        materialize(bars, "traded-bars"),
        ["coin", "hour_start"],
        "close",
        "median_close",
        F.count_distinct("symbol").alias("markets"),
        F.sum("volume").alias("volume"),
        (F.sum(F.col("close") * F.col("volume")) / F.sum("volume")).alias(
            "weighted_close"
        ),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.min(F.struct(-F.col("volume"), "symbol"))["symbol"].alias("lead_symbol"),
    )
    close_cols = [f"{stat}_close" for stat in ("weighted", "median", "min", "max")]
    return composite.select(
        "coin", "hour_start", "markets", "volume", *close_cols, "lead_symbol"
    )


def coin_market_share(asset_hourly: DataFrame) -> DataFrame:
    """Compute each market's monthly share of coin turnover and premium over the median price."""
    timestamp_key = ["coin", "open_time_utc"]
    month_key = ["coin", "month_start"]
    bars = (
        current_bars(asset_hourly)
        .filter(all_positive("close", "quote_volume"))
        .withColumn("month_start", F.trunc(to_local_date("open_time_local"), "month"))
        .select(*timestamp_key, "month_start", "symbol", "close", "quote_volume")
    )
    bars = materialize(bars, "traded-bars")
    median_closes = group_with_median(
        bars, timestamp_key, "close", "median_close", F.count("*").alias("markets")
    ).filter(F.col("markets") >= 2)

    premium = F.col("close") / F.col("median_close")
    market_stats = (
        join_aggregate(bars, median_closes, timestamp_key, "left")
        .groupBy(*month_key, "symbol")
        .agg(
            F.sum("quote_volume").alias("quote_volume"),
            F.count(premium).alias("compared_bars"),
            F.avg(premium).alias("mean_premium"),
            F.max(premium).alias("max_premium"),
        )
    )
    coin_totals = bars.groupBy(*month_key).agg(
        F.sum("quote_volume").alias("coin_volume")
    )
    return join_aggregate(market_stats, coin_totals, month_key).select(
        *month_key,
        "symbol",
        "quote_volume",
        (F.col("quote_volume") / F.col("coin_volume")).alias("turnover_share"),
        "compared_bars",
        "mean_premium",
        "max_premium",
    )


def approx_return_quantiles(asset_hourly: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate hourly return quantiles per coin, with rank error at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        percent_change("open", "close"), list(_QUANTILES.values()), accuracy
    )
    return (
        positive_price_bars(asset_hourly)
        .groupBy("coin")
        .agg(
            F.count("*").alias("bars"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def daily_activity_sketches(asset_hourly: DataFrame) -> DataFrame:
    """Build theta sketches of the distinct markets and coins traded on each local date.

    Sketches are bounded in size. Their union retains the smallest hashes, so its estimate is
    unaffected by row order or duplicates.
    """
    return (
        asset_hourly.filter(F.col("trades") > 0)
        .groupBy(to_local_date("open_time_local").alias("date_local"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64("symbol"), _SKETCH_LG_CONFIG_K).alias(
                "markets"
            ),
            F.theta_sketch_agg(F.xxhash64("coin"), _SKETCH_LG_CONFIG_K).alias("coins"),
        )
    )


def approx_active_markets(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct markets and coins traded per day, month and year."""
    return (
        sketches.select("*", enclosing_periods("date_local", ("day", "month", "year")))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _SKETCH_LG_CONFIG_K)
                ).alias(name)
                for name in ("markets", "coins")
            ],
        )
    )
