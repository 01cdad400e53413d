"""Deduplicate bars by selecting one row from their duplicates and revisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import all_positive
from barloom.operators.sieve import split_by_bloom_filter

BAR_KEY = ["symbol", "open_time_utc"]

# A provisional equity row has lower volume than the final one. Prices only break ties.
_FINAL_BAR_ORDER = ["volume", "close", "open", "high", "low"]


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep one row per key: the one with the highest ``order_cols``, with nulls ranked lowest.

    Spark also applies the one-row-per-key limit in each task before the shuffle, so even a bar
    with a billion duplicates costs no more than scanning them.
    """
    rank_window = Window.partitionBy(*keys).orderBy(
        *[F.desc(name) for name in order_cols]
    )
    ranked = df.withColumn("version_rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("version_rank") == 1).drop("version_rank")


def current_bars(asset_hourly: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each hourly asset bar."""
    return deduplicate_by_max(asset_hourly, BAR_KEY, ["load_datetime_local"])


def compacted_bars(asset_hourly: DataFrame) -> DataFrame:
    """Return the same rows as :func:`current_bars`, for a rewrite that shuffles by other keys.

    Duplicates are detected from the key columns alone, so unique bars can skip the shuffle.
    """
    duplicate_keys = asset_hourly.groupBy(*BAR_KEY).count().filter(F.col("count") > 1)
    possible_duplicates, unique_bars = split_by_bloom_filter(
        asset_hourly, duplicate_keys, BAR_KEY
    )
    return unique_bars.unionByName(current_bars(possible_duplicates))


def positive_price_bars(asset_hourly: DataFrame) -> DataFrame:
    """Keep the current bars with a positive open and close, for which a return is defined."""
    return current_bars(asset_hourly).filter(all_positive("open", "close"))


def deduplicate_equity_bars(equity: DataFrame, time_col: str) -> DataFrame:
    """Return the final version of each equity bar, keyed by symbol and ``time_col``."""
    return deduplicate_by_max(equity, ["symbol", time_col], _FINAL_BAR_ORDER)
