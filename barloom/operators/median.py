"""Exact medians for groups of any size.

Spark's ``median`` holds every distinct value of a group in one task. However, clamping the values
to any interval that contains the middle values leaves the median unchanged. For large groups,
quantile sketches narrow such an interval until it contains few values, and ``median`` then runs
on the clamped values. The result is exact; the sketches only bound memory usage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import clamp
from barloom.functions.statistics import array_median
from barloom.storage import materialize

# Maximum number of distinct values per group in a single task.
VALUES_PER_TASK = 200_000

# The bounds table has one small row per large group: its keys and two numbers.
_MAX_BROADCAST_GROUPS = 500_000

# Each pass splits the open interval into quantile steps and keeps a margin around the median. The
# sketch error is at most half a step, so the margin always contains both middle values.
_QUANTILE_STEPS = 1000
_MARGIN_STEPS = 3
_SHRINK_PER_PASS = _QUANTILE_STEPS // (2 * _MARGIN_STEPS + 2)


def group_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *aggregates: Column,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute ``aggregates`` by ``keys``, plus the exact median of ``value_col`` as ``output_col``.

    ``df`` is scanned twice if all groups are small. Large groups need a few more passes, one for
    each factor of 125 by which they exceed ``values_per_task``. Keys must not be null.
    """
    if values_per_task < _QUANTILE_STEPS:
        raise ValueError(f"values_per_task must be at least {_QUANTILE_STEPS}")
    keys = list(keys)
    large_groups = df.groupBy(*keys).count().filter(F.col("count") > values_per_task)
    num_large_groups, max_values_in_bounds = large_groups.agg(
        F.count("*"), F.max("count")
    ).first()

    def aggregate_small_groups(small_groups_df: DataFrame) -> DataFrame:
        # collect_list gains nothing from partial aggregation, so shuffle first.
        median = array_median(F.collect_list(value_col)).alias(output_col)
        return (
            small_groups_df.repartition(*keys).groupBy(*keys).agg(*aggregates, median)
        )

    if not num_large_groups:
        return aggregate_small_groups(df)

    def materialize_for_join(bounds: DataFrame) -> DataFrame:
        materialized = materialize(bounds, "median")
        return (
            F.broadcast(materialized)
            if num_large_groups <= _MAX_BROADCAST_GROUPS
            else materialized
        )

    unbounded = {"floor": F.lit(float("-inf")), "ceiling": F.lit(float("inf"))}
    bounds = materialize_for_join(large_groups.drop("count").withColumns(unbounded))
    while max_values_in_bounds > values_per_task:
        bounds = materialize_for_join(
            _narrow_median_bounds(df.join(bounds, keys), keys, value_col)
        )
        max_values_in_bounds //= _SHRINK_PER_PASS
    median = F.median(clamp(value_col, F.col("floor"), F.col("ceiling"))).alias(
        output_col
    )
    large_group_results = df.join(bounds, keys).groupBy(*keys).agg(*aggregates, median)
    return aggregate_small_groups(df.join(bounds, keys, "left_anti")).union(
        large_group_results
    )


def _narrow_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Tighten each group's ``floor`` and ``ceiling`` bounds around its median."""
    value = F.col(value_col)
    lower_bound = F.col("floor")
    upper_bound = F.col("ceiling")
    value_in_bounds = F.when(
        (value > lower_bound) & (value < upper_bound), value.cast("double")
    )
    probabilities = F.expr(
        f"array({', '.join(f'{step / _QUANTILE_STEPS}D' for step in range(_QUANTILE_STEPS + 1))})"
    )
    group_stats = df.groupBy(*keys, "floor", "ceiling").agg(
        (F.count(value) / 2 - F.count_if(value <= lower_bound)).alias("middle"),
        F.count(value_in_bounds).alias("inside"),
        F.percentile_approx(value_in_bounds, probabilities, 2 * _QUANTILE_STEPS).alias(
            "marks"
        ),
    )
    median_step = F.when(
        F.col("inside") >= _QUANTILE_STEPS,
        F.round(F.try_divide("middle", "inside") * _QUANTILE_STEPS),
    )

    def get_quantile(step: Column) -> Column:
        return F.get("marks", clamp(step, 0, _QUANTILE_STEPS).cast("int"))

    lower_step = median_step - _MARGIN_STEPS
    upper_step = median_step + _MARGIN_STEPS
    return group_stats.select(
        *keys,
        F.when(lower_step >= 0, get_quantile(lower_step))
        .otherwise(lower_bound)
        .alias("floor"),
        F.when(upper_step <= _QUANTILE_STEPS, get_quantile(upper_step))
        .otherwise(upper_bound)
        .alias("ceiling"),
    )
