"""Daily market and coin rankings, and a cap-weighted index of all coins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.chunked import running_sums
from barloom.operators.skew import join_aggregate
from barloom.operators.windows import value_at_day_offset
from barloom.storage import materialize

_BUCKETS_PER_DOUBLING = 8


def top_daily_movers(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and losers for each day.

    Spark applies the limit before and after the shuffle, so no task receives all markets for a day.
    """
    daily_return = F.col("daily_return_pct")
    rank_window = Window.partitionBy("date_local", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    return (
        daily.filter(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gain").otherwise("loss"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "date_local",
            "side",
            F.col("place").cast("long"),
            "symbol",
            "daily_return_pct",
            "close",
            "quote_volume",
        )
    )


def market_cap_ranking(reported_values: DataFrame) -> DataFrame:
    """Compute each coin's daily rank by reported market cap, dominance and 7-day rank gain.

    Ranks use running counts over narrow cap buckets, so no task processes all coins for a day.
    """
    cap = F.col("market_cap_usd")
    caps = materialize(
        reported_values.filter(cap > 0).select("coin", "date_local", cap), "caps"
    )
    daily_totals = caps.groupBy("date_local").agg(
        F.count("*").alias("coins"), F.sum(cap).alias("total")
    )
    bucket = F.floor(F.log2(cap) * _BUCKETS_PER_DOUBLING)
    running_counts = running_sums(
        caps, ["date_local"], "market_cap_usd", bucket, {"no_larger": F.lit(1)}
    )
    return (
        join_aggregate(running_counts, daily_totals, ["date_local"])
        .select(
            *caps.columns,
            (F.col("coins") - F.col("no_larger") + 1).alias("cap_rank"),
            (100 * cap / F.col("total")).alias("dominance_pct"),
        )
        .withColumn(
            "rank_gain_7d",
            value_at_day_offset("cap_rank", -7, ["coin"]) - F.col("cap_rank"),
        )
    )


def cap_weighted_index(
    reported_values: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute a chain-linked price index of all coins, weighted by previous-day market cap."""
    weight = F.col("previous_cap")
    daily_growth = (
        reported_values.withColumns(
            {
                "previous_price": value_at_day_offset("price_usd", -1, ["coin"]),
                "previous_cap": value_at_day_offset("market_cap_usd", -1, ["coin"]),
            }
        )
        .dropna(subset=["price_usd", "previous_price", "previous_cap"])
        .groupBy("date_local")
        .agg(
            F.count("*").alias("members"),
            (
                F.sum(F.col("price_usd") / F.col("previous_price") * weight)
                / F.sum(weight)
            ).alias("growth"),
        )
    )
    log_levels = running_sums(
        materialize(daily_growth, "index-days"),
        [],
        "date_local",
        F.year("date_local"),
        {"log_level": F.log("growth")},
    )
    return log_levels.select(
        *daily_growth.columns, (base_level * F.exp("log_level")).alias("index_level")
    )
