"""Join and partitioning helpers that mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_COLUMN = 32


def fits_broadcast(keys_df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Check whether a table of string and fixed-width join keys is small enough to broadcast."""
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in keys_df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, F.lit(_BYTES_PER_COLUMN * len(keys_df.columns)))
    # The hash table stores each row twice: once as the key and once as the value.
    return keys_df.agg(F.zeroifnull(F.sum(2 * row_bytes))).first()[0] <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it is small enough, to avoid shuffling the other side's hot keys."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate that has one row per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle. An aggregate already partitioned by the join key would run in the same stage as the
    join instead. Repartitioning it by a different hash prevents that, and still lets Spark
    broadcast it if it turns out to be small.
    """
    return df.join(aggregated_df.repartition(F.xxhash64(*keys)), list(keys), how)


def repartition_if_needed(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
