"""Conform batches to the schema of their target table."""

import re
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.clock import instant_literal, instant_to_local
from barloom.functions.parsing import TWO_LEVEL_HEADER_PATTERN


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case the column names, keeping only the first level of two-level headers."""
    names = [
        re.sub(TWO_LEVEL_HEADER_PATTERN, r"\1", name.strip()) for name in df.columns
    ]
    return df.toDF(*[name.strip().lower() for name in names])


def prefix_columns(df: DataFrame, prefix: str, columns: Iterable[str]) -> DataFrame:
    """Prefix the given columns to avoid name collisions when joining two instruments."""
    return df.withColumnsRenamed({name: prefix + name for name in columns})


def cast_measures(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. An invalid value fails the job regardless of ANSI mode."""

    def checked_cast(name: str, dtype: str) -> Column:
        value = F.col(name)
        error_message = F.concat(
            F.lit(f"{name} must be {dtype}, not "), value.cast("string")
        )
        return F.coalesce(
            value.try_cast(dtype),
            F.when(value.isNotNull(), F.raise_error(error_message)),
        )

    current_types = dict(df.dtypes)
    casts = {
        name: checked_cast(name, dtype)
        for name, dtype in column_types.items()
        if current_types.get(name) != dtype
    }
    return df.withColumns(casts) if casts else df


def conform_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the given columns, in order. A missing column raises an error."""
    projected = df if df.columns == list(column_types) else df.selectExpr(*column_types)
    return cast_measures(projected, column_types)


def with_load_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the same ``load_datetime_local`` timestamp to every row in the batch."""
    return df.withColumn(
        "load_datetime_local", instant_to_local(instant_literal(run_time))
    )


def union_batches(*batches: DataFrame, schema: str = "struct<>") -> DataFrame:
    """Union batches by column name, preserving duplicates.

    If there are no batches, return an empty DataFrame with the given ``schema``.
    """
    if not batches:
        return SparkSession.active().createDataFrame([], schema)
    return reduce(DataFrame.unionByName, batches)


def union_labelled(label_col: str, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union named batches, prepending a ``label_col`` column that holds each batch's name."""
    return union_batches(
        *[df.select(F.lit(name).alias(label_col), "*") for name, df in batches.items()]
    )
