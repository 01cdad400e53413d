"""Exact top-k inner product search with block-max pruning.

See Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024).
A term is a vector dimension, and a block is a range of documents. The per-term min and max
weights of a block give an upper bound on its scores. A query scans blocks in descending order of
that bound and stops when it falls below the k-th score. Pruning is most effective when adjacent
ids have similar vectors or the vectors are sparse; the result is exact either way.

The same pruning limits the shuffle. A shard is a larger id range with its own min and max
weights. A query first searches the shard with the highest upper bound. The k-th score found there
becomes its threshold (``floor``), and it is then routed only to shards whose bound meets that
threshold. Each task joins one shard with a bounded batch of queries and emits at most ``k`` rows
per query.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.block_index import BlockIndex, score_upper_bounds
from barloom.llm.frames import checkpoint
from barloom.llm.vectors import as_matrix, top_k_matches, filter_valid_vectors
from barloom.session import register_pickle_by_value
from barloom.storage import discard

register_pickle_by_value(__name__)

_QUERY_BATCH_SIZE = 256
_SHARDS_AT_ONCE = 1024


def top_k(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 1.0,
    shard_size: int = 8192,
    batch_size: int = 4096,
    block_size: int = 16,
) -> DataFrame:
    """Return up to ``k`` top-scoring documents per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` and are filtered by ``filter_valid_vectors``;
    other columns are ignored. Each component ``x`` is quantized to ``floor(scale * x)``, and short
    vectors are zero-padded. The score is the exact integer inner product, with ties broken by the
    smaller id. A document with the query's own id is excluded. If either input is empty, so is
    the result. A score that overflows 64 bits raises an error.
    """
    documents = checkpoint(_with_integer_weights(documents, scale), "documents")
    queries = checkpoint(_with_integer_weights(queries, scale), "queries")
    num_terms = documents.union(queries).agg(F.max(F.size("weights"))).first()[0] or 1
    index = ShardedIndex(documents, num_terms, shard_size, batch_size, block_size)
    discard(documents)

    first_visits = index.first_visits(queries)
    first_matches = checkpoint(index.search(first_visits, k), "first-matches")
    thresholds = first_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    further_visits = index.further_visits(
        first_visits.drop("floor").join(thresholds, "vec_id", "left")
    )
    discard(queries, first_visits)
    return top_k_matches(first_matches.union(index.search(further_visits, k)), k)


class ShardedIndex:
    """Documents (``vec_id``, integer ``weights``) sharded by id range, with min/max statistics.

    A visit is a row that routes a query to a shard. It holds the query's ``vec_id`` and
    ``weights``, a nullable score threshold (``floor``), and the target ``shard``.
    """

    def __init__(
        self,
        documents: DataFrame,
        num_terms: int,
        shard_size: int,
        batch_size: int,
        block_size: int,
    ):
        self._terms = num_terms
        self._batch_size = batch_size
        self._block_size = block_size
        self._count = documents.count() // shard_size + 1
        partitioned = documents.repartitionByRange(self._count, "vec_id")
        sharded = partitioned.withColumn("shard", F.spark_partition_id().cast("long"))
        self._shards = checkpoint(sharded, "shards")
        self._extremes = checkpoint(_extremes(self._shards, num_terms), "extremes")

    def first_visits(self, queries: DataFrame) -> DataFrame:
        """Route each query to the shard with the highest score upper bound."""

        def select_best_shard(
            batch: pa.Table, shard_ids: np.ndarray, bounds: np.ndarray
        ) -> pa.Table:
            best = [shard_ids[bounds.argmax(axis=1)], bounds.max(axis=1).astype(float)]
            return pa.table([batch["vec_id"], *best], ["vec_id", "shard", "bound"])

        best_shards = (
            self._with_bounds(
                queries, select_best_shard, "vec_id long, shard long, bound double"
            )
            .groupBy("vec_id")
            .agg(F.max(F.struct("bound", "shard"))["shard"].alias("shard"))
        )
        visits = queries.join(best_shards, "vec_id").withColumn(
            "floor", F.lit(None).cast("long")
        )
        return checkpoint(visits, "visits")

    def further_visits(self, visits: DataFrame) -> DataFrame:
        """Given one visit per query, route it to all other shards whose bound meets ``floor``."""

        def select_candidate_shards(
            batch: pa.Table, shard_ids: np.ndarray, bounds: np.ndarray
        ) -> pa.Table:
            thresholds = batch["floor"]
            is_candidate = bounds >= thresholds.fill_null(0).to_numpy()[:, None]
            is_candidate |= thresholds.is_null().to_numpy()[:, None]
            is_candidate &= shard_ids != batch["shard"].to_numpy()[:, None]
            routes = pa.array(
                [shard_ids[mask] for mask in is_candidate], pa.list_(pa.int64())
            )
            return batch.select(["vec_id", "weights", "floor"]).append_column(
                "route", routes
            )

        schema = "vec_id long, weights array<long>, floor long, route array<long>"
        routes = checkpoint(
            self._with_bounds(visits, select_candidate_shards, schema), "routes"
        )
        return routes.select(
            "vec_id", "weights", "floor", F.explode("route").alias("shard")
        )

    def search(self, visits: DataFrame, k: int) -> DataFrame:
        """Return each visit's top ``k`` (``query_id, vec_id, score``) at or above its ``floor``."""
        num_terms = self._terms
        block_size = self._block_size

        def search_shard(shard: pa.Table, batch: pa.Table) -> pa.Table:
            index = BlockIndex(
                *_ids_and_weights(shard.sort_by("vec_id"), num_terms), block_size
            )
            matches = [np.empty((3, 0), np.int64)]
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                thresholds = chunk["floor"].to_pylist()
                matches.append(
                    index.search(*_ids_and_weights(chunk, num_terms), k, thresholds)
                )
            return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])

        num_batches = F.ceil(F.count("*") / self._batch_size).alias("batches")
        batch_counts = checkpoint(visits.groupBy("shard").agg(num_batches), "demand")
        replicated_shards = self._shards.join(batch_counts, "shard").withColumn(
            "batch", _explode_salts(F.col("batches"))
        )
        salted_visits = visits.join(batch_counts, "shard").withColumn(
            "batch", _hash_salt(F.col("batches"))
        )
        return (
            replicated_shards.drop("batches")
            .groupBy("shard", "batch")
            .cogroup(salted_visits.drop("batches").groupBy("shard", "batch"))
            .applyInArrow(search_shard, "query_id long, vec_id long, score long")
        )

    def _with_bounds(
        self,
        queries: DataFrame,
        select_shards: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``select_shards`` to the score bounds of each query batch and section of shards."""
        num_terms = self._terms

        def route_batch(section: pa.Table, batch: pa.Table) -> pa.Table:
            if not (len(section) and len(batch)):
                return pa.table({})
            section = section.sort_by("shard")
            weight_bounds = (
                as_matrix(section[name], num_terms) for name in ("highest", "lowest")
            )
            bounds = score_upper_bounds(
                as_matrix(batch["weights"], num_terms), *weight_bounds
            )
            return select_shards(batch, section["shard"].to_numpy(), bounds)

        num_batches = F.lit(queries.count() // self._batch_size + 1)
        num_sections = F.lit(self._count // _SHARDS_AT_ONCE + 1)
        salted_queries = queries.withColumns(
            {"section": _explode_salts(num_sections), "batch": _hash_salt(num_batches)}
        )
        return (
            self._extremes.withColumn("section", F.col("shard") % num_sections)
            .withColumn("batch", _explode_salts(num_batches))
            .groupBy("section", "batch")
            .cogroup(salted_queries.groupBy("section", "batch"))
            .applyInArrow(route_batch, schema)
        )


def _with_integer_weights(df: DataFrame, scale: float) -> DataFrame:
    weights = F.transform("embedding", lambda component: F.floor(component * scale))
    return filter_valid_vectors(df).select("vec_id", weights.alias("weights"))


def _extremes(shards: DataFrame, num_terms: int) -> DataFrame:
    """Compute the max (``highest``) and min (``lowest``) weight of each term per shard."""
    padding = F.array_repeat(F.lit(0).cast("long"), num_terms - F.size("weights"))
    return (
        shards.select(
            "shard", F.posexplode(F.concat("weights", padding)).alias("term", "weight")
        )
        .groupBy("shard", "term")
        .agg(F.max("weight").alias("highest"), F.min("weight").alias("lowest"))
        .groupBy("shard")
        .agg(
            F.sort_array(F.collect_list(F.struct("term", "highest", "lowest"))).alias(
                "terms"
            )
        )
        .select("shard", "terms.highest", "terms.lowest")
    )


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))


def _hash_salt(num_salts: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_salts)


def _ids_and_weights(table: pa.Table, num_terms: int) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), as_matrix(table["weights"], num_terms)
