"""Shared vector search helpers for input validation, matrix conversion and ranking."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``embedding`` for each valid row.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    The rest are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return (
        df.filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


def top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches, ranked from 1. Ties go to the smaller ``vec_id``."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert Arrow vectors to a matrix with one row per vector, zero-padding short vectors."""
    values = np.asarray(pc.list_flatten(vectors))
    matrix = np.zeros((len(vectors), dimensions), values.dtype)
    matrix[
        np.arange(dimensions) < np.asarray(pc.list_value_length(vectors))[:, None]
    ] = values
    return matrix
