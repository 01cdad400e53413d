"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators.skew import join_aggregate
from barloom.storage import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared storage and clean up its upstream shuffle files.

    Spark otherwise keeps shuffle files until a later garbage collection, so a multi-step job
    would need enough disk space for all of them at once.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add or replace the columns ``derive`` builds from the match.

    ``join_keys`` maps each lookup key column to an expression on ``df``; the join is null-safe.
    The match is passed as a struct, or null if unmatched, to avoid column name collisions.
    Checkpoint the lookup first: Spark then broadcasts it only if its actual size is small,
    and can split skewed keys otherwise.
    """
    entry_col = unique_column_name(df, "entry")
    entries = lookup_df.select(F.struct("*").alias(entry_col))
    conditions = [
        value.eqNullSafe(F.col(entry_col)[key]) for key, value in join_keys.items()
    ]
    return (
        df.join(entries, conditions, "left")
        .withColumns(derive(F.col(entry_col)))
        .drop(entry_col)
    )


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53


def hash_bucket(key: Column | str, num_rows: int, rows_per_bucket: int) -> Column:
    """Hash ``key`` into one of ``ceil(num_rows / rows_per_bucket)`` buckets (at least one)."""
    return F.pmod(F.xxhash64(key), F.lit(max(1, -(-num_rows // rows_per_bucket))))


def salt_groups(
    df: DataFrame, keys: Sequence[str], id_col: str, rows_per_salt: int
) -> DataFrame:
    """Add a ``part`` salt that splits each group into buckets of up to about ``rows_per_salt``.

    ``id_col`` must be unique within each group of ``keys``.
    """
    salt_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("part")
    )
    return join_aggregate(df, salt_counts, keys).withColumn(
        "part", F.pmod(F.xxhash64(id_col), "part")
    )
