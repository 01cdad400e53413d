"""Approximate nearest neighbour search over sparse unit vectors by cosine similarity.

To avoid an all-pairs comparison, vectors are sorted by random-hyperplane LSH signatures
(Charikar, 2002), which places similar vectors together, and compared only within blocks of the
sorted order. Block size is bounded regardless of how many vectors share a signature. Passes with
new hyperplanes are added until the result meets the quality threshold, measured against an exact
search for a small sample of probe vectors.

Input rows have an ``id``, the ``labels`` that neighbours must not share, and the vector as
``dimensions`` (integers from a bounded range, such as days) with their ``values``.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.conform import union_batches
from barloom.session import register_pickle_by_value
from barloom.storage import discard, materialize

log = logging.getLogger(__name__)
register_pickle_by_value(__name__)

# Signature length for each sort order in a pass; ties are broken randomly. Short signatures mix
# other vectors into clusters of near-duplicates, which would otherwise only be compared internally.
_SIGNATURE_BITS = (0, 8, 32, 32)
_BLOCKS_PER_TASK = 256
_NUM_PROBES = 64
_ROUNDING_TOLERANCE = 1e-14
_MATCH_SCHEMA = "id string, neighbour string, similarity double"


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The matches (``rows``) and the maximum number of comparisons per vector (``candidates``)."""

    rows: DataFrame
    candidates: int


def nearest_neighbours(
    vectors: DataFrame, k: int, min_quality: float = 0.95, block_size: int | None = None
) -> NeighbourSearchResult:
    """Find up to ``k`` neighbours with positive similarity for each ``id``, ranked by ``place``.

    Similarities are exact. Their sum over the probes is at least ``min_quality`` times the sum
    from an exact search. ``block_size`` defaults to twice the square root of the number of
    vectors, clamped between 32 and 1,024.
    """
    vectors = materialize(vectors, "vectors")
    num_vectors = vectors.count()
    block_size = block_size or min(max(2 * math.isqrt(num_vectors), 32), 1024)

    probes = vectors.orderBy(F.xxhash64("id")).limit(_NUM_PROBES).toPandas()
    is_probe = F.col("id").isin(probes["id"].tolist())
    exact_score = _total_similarity(_exact_search(probes, vectors, k, block_size))

    num_partitions = len(_SIGNATURE_BITS) * (
        num_vectors // (block_size * _BLOCKS_PER_TASK) + 1
    )
    previous_results = []
    for pass_no in count(1):
        matches = _search_blocks(
            _partition_by_signature(vectors, pass_no, num_partitions), k, block_size
        )
        matches = union_batches(
            matches, *(result.drop("place") for result in previous_results)
        )
        top_matches = materialize(_rank_matches(matches, k), "neighbours")
        discard(*previous_results)
        score = _total_similarity(top_matches.where(is_probe))
        log.info("neighbour search, pass %d: %.2f of %.2f", pass_no, score, exact_score)
        if score >= min_quality * exact_score - 1e-9:
            return NeighbourSearchResult(
                top_matches, pass_no * len(_SIGNATURE_BITS) * (block_size - 1)
            )
        previous_results = [top_matches]


def top_k_matches(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return up to ``k`` most similar candidates per query, using one matrix multiplication."""
    active_dims = np.unique(
        np.concatenate([*queries["dimensions"], *candidates["dimensions"]])
    )
    similarity = (
        _to_dense_matrix(queries, active_dims)
        @ _to_dense_matrix(candidates, active_dims).T
    )

    columns_by_label: dict[str, list[int]] = {}
    for column, labels in enumerate(candidates["labels"]):
        for label in labels:
            columns_by_label.setdefault(label, []).append(column)
    for row, labels in enumerate(queries["labels"]):
        for label in labels:
            similarity[row, columns_by_label.get(label, [])] = 0

    effective_k = min(k, len(candidates))
    columns = np.argpartition(-similarity, effective_k - 1, axis=1)[
        :, :effective_k
    ].ravel()
    rows = np.repeat(np.arange(len(queries)), effective_k)
    matches = pd.DataFrame(
        {
            "id": queries["id"].to_numpy()[rows],
            "neighbour": candidates["id"].to_numpy()[columns],
            "similarity": similarity[rows, columns],
        }
    )
    return matches[matches["similarity"] > _ROUNDING_TOLERANCE]


def _to_dense_matrix(vectors: pd.DataFrame, active_dims: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(vectors), len(active_dims)))
    rows = np.repeat(np.arange(len(vectors)), vectors["dimensions"].map(len))
    columns = np.searchsorted(
        active_dims, np.concatenate(vectors["dimensions"].tolist())
    )
    matrix[rows, columns] = np.concatenate(vectors["values"].tolist())
    return matrix


def _iter_blocks(
    batches: Iterator[pd.DataFrame], block_size: int
) -> Iterator[pd.DataFrame]:
    """Rechunk a partition's batches, in order, into blocks of at most ``block_size`` rows."""
    buffer = None
    for batch in batches:
        buffer = pd.concat([buffer, batch])
        while len(buffer) > block_size:
            yield buffer.iloc[:block_size]
            buffer = buffer.iloc[block_size:]
    if buffer is not None and len(buffer):
        yield buffer


def _search_blocks(vectors: DataFrame, k: int, block_size: int) -> DataFrame:
    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _iter_blocks(batches, block_size):
            unique_vectors = block.drop_duplicates("id")
            yield top_k_matches(unique_vectors, unique_vectors, k)

    return vectors.mapInPandas(search_partition, _MATCH_SCHEMA)


def _exact_search(
    probes: pd.DataFrame, vectors: DataFrame, k: int, block_size: int
) -> DataFrame:
    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _iter_blocks(batches, block_size):
            yield top_k_matches(probes, block, k)

    return _rank_matches(vectors.mapInPandas(search_partition, _MATCH_SCHEMA), k)


def _partition_by_signature(
    vectors: DataFrame, seed: int, num_partitions: int
) -> DataFrame:
    """Replicate the vectors once per sort order into evenly sized, sorted range partitions."""

    def add_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _iter_blocks(batches, 1024):
            active_dims = np.unique(np.concatenate(block["dimensions"].tolist()))
            hyperplanes = [
                np.random.default_rng([seed, dimension % 2**32]).normal(
                    size=sum(_SIGNATURE_BITS)
                )
                for dimension in active_dims.tolist()
            ]
            sign_bits = np.split(
                _to_dense_matrix(block, active_dims) @ hyperplanes > 0,
                np.cumsum(_SIGNATURE_BITS)[:-1],
                1,
            )
            for order, bits in enumerate(sign_bits):
                yield block.assign(
                    order=order, signature=bits @ 2 ** np.arange(bits.shape[1])
                )

    schema = f"{vectors.schema.toDDL()}, order int, signature long"
    hashed_vectors = vectors.mapInPandas(add_signatures, schema)
    sort_keys = ["order", "signature", F.xxhash64("id", "order", F.lit(seed))]
    return hashed_vectors.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    return (
        matches.groupBy("id", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
    )


def _total_similarity(matches: DataFrame) -> float:
    return matches.agg(F.zeroifnull(F.sum("similarity"))).first()[0]
