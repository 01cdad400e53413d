"""Approximate nearest neighbours by cosine similarity, using beam search on an NN-descent graph.

Each query keeps a beam of the nearest nodes visited so far. Each iteration takes the unvisited
neighbours of the nodes just added to the beams and joins them with the graph for all queries at
once, so neither the graph nor the queries need to fit on one machine. The final candidates are
reranked by exact cosine similarity.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.frames import checkpoint
from barloom.llm.neighbour_graph import (
    build_graph,
    code_distance,
    quantize_vector,
    vector_node_id,
)
from barloom.llm.vectors import as_matrix, top_k_matches, filter_valid_vectors
from barloom.operators.skew import join_aggregate
from barloom.session import register_pickle_by_value
from barloom.storage import discard

log = logging.getLogger(__name__)
register_pickle_by_value(__name__)

_NUM_ENTRY_POINTS = 4
# A search stops once its beam is full and an iteration adds no node to this top fraction of it.
_LEADING_SHARE = 0.25
_SCORE_TOLERANCE = 1e-12


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    degree: int = 32,
    beam_width: int = 160,
    min_recall: float = 0.92,
    sample_size: int = 256,
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Zero vectors and rows rejected by
    ``filter_valid_vectors`` are dropped, and shorter vectors are zero-padded. The score is the
    double-precision cosine similarity of the original vectors, with ties broken by the smaller
    id. A query never matches the row with its own id.

    Recall is measured against brute force on up to ``sample_size`` queries. The search is retried
    with double the beam width until recall reaches ``min_recall`` or stops improving.
    """
    vectors, queries = (
        checkpoint(_with_norms(df), "vectors") for df in (vectors, queries)
    )
    dimensions = vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 1
    graph = build_graph(vectors, dimensions, degree)
    ground_truth = checkpoint(
        _brute_force_neighbours(vectors, queries, k, dimensions, sample_size), "truth"
    )

    beam_width = max(beam_width, k + 1)
    prev_recall = -1.0
    while True:
        candidates = beam_search(graph, queries, dimensions, beam_width)
        neighbours = checkpoint(
            _rerank_candidates(candidates, vectors, queries, k), "neighbours"
        )
        recall = _recall(neighbours, ground_truth)
        log.info("graph search: recall %.3f with a beam of %d", recall, beam_width)
        if recall >= min_recall or recall <= prev_recall:
            break
        discard(neighbours)
        beam_width, prev_recall = 2 * beam_width, recall
    if recall < min_recall:
        log.warning(
            "graph search: recall stays at %.3f; the graph needs a higher degree",
            recall,
        )
    discard(vectors, queries, graph, ground_truth)
    return neighbours


def beam_search(
    graph: DataFrame, queries: DataFrame, dimensions: int, beam_width: int
) -> DataFrame:
    """Return a ``query_id, node`` row for every node in each query's final beam.

    A search starts at the query's own vector if it is in the graph, otherwise at the nearest of a
    few fixed entry points.
    """
    entry_points = [
        row.node for row in graph.select("node").orderBy("node").take(_NUM_ENTRY_POINTS)
    ]
    start_nodes = F.array_distinct(
        F.array(vector_node_id(F.col("embedding")), *map(F.lit, entry_points))
    )
    states = queries.select(
        F.col("vec_id").alias("query_id"),
        quantize_vector(F.col("embedding"), dimensions).alias("goal"),
        F.array().cast("array<long>").alias("beam"),
        F.array().cast("array<double>").alias("distances"),
        F.lit(math.inf).alias("reach"),
        F.array().cast("array<long>").alias("seen"),
        start_nodes.alias("pending"),
    )
    states = checkpoint(states, "walks")
    while not states.filter(F.size("pending") > 0).isEmpty():
        candidates = (
            states.select(
                "query_id", "goal", "reach", F.explode("pending").alias("node")
            )
            .join(graph, "node")
            .withColumn("distance", code_distance(F.col("goal"), F.col("code")))
            .filter(F.col("distance") < F.col("reach"))
            .select(
                F.col("query_id").alias("visitor"), "node", "distance", "neighbours"
            )
        )
        next_states = (
            states.groupBy("query_id")
            .cogroup(candidates.groupBy("visitor"))
            .applyInArrow(
                lambda state, visited: _advance_beam(state, visited, beam_width),
                states.schema,
            )
        )
        prev_states = states
        states = checkpoint(next_states, "walks")
        discard(prev_states)
    return states.select("query_id", F.explode("beam").alias("node"))


def _advance_beam(state: pa.Table, candidates: pa.Table, beam_width: int) -> pa.Table:
    """Merge candidate nodes into one query's beam and compute the nodes to visit next."""
    prev_beam, distances, seen = (
        state[name][0].values.to_numpy() for name in ("beam", "distances", "seen")
    )
    if not len(prev_beam):
        candidates = candidates.sort_by(
            [("distance", "ascending"), ("node", "ascending")]
        ).slice(0, 1)
        seen = candidates["node"].to_numpy()
    nodes = np.concatenate([prev_beam, candidates["node"].to_numpy()])
    distances = np.concatenate([distances, candidates["distance"].to_numpy()])
    top_indices = np.lexsort([nodes, distances])[:beam_width]
    is_new = top_indices >= len(prev_beam)
    is_full = len(top_indices) == beam_width

    if is_full and not is_new[: math.ceil(_LEADING_SHARE * beam_width)].any():
        is_new[:] = False
    neighbour_lists = (
        candidates["neighbours"]
        .combine_chunks()
        .take(top_indices[is_new] - len(prev_beam))
    )
    pending = np.setdiff1d(
        neighbour_lists.flatten().unique().to_numpy(), seen, assume_unique=True
    )
    return pa.table(
        {
            "query_id": state["query_id"],
            "goal": state["goal"],
            "beam": [nodes[top_indices]],
            "distances": [distances[top_indices]],
            "reach": [distances[top_indices[-1]] if is_full else math.inf],
            "seen": [np.concatenate([seen, pending]) if len(pending) else pending],
            "pending": [pending],
        }
    )


def _rerank_candidates(
    candidates: DataFrame, vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Expand candidate nodes to their vector rows and return the top ``k`` by exact similarity.

    Only the first ``k + 1`` duplicates of a vector can appear in a result, so the rest are dropped.
    """
    node_vectors = (
        vectors.withColumn("node", vector_node_id(F.col("embedding")))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
        )
        .filter(F.col("place") <= k + 1)
    )
    cosine = _dot(F.col("query"), F.col("embedding")) / (
        F.col("query_norm") * F.col("norm")
    )
    matches = (
        join_aggregate(candidates, node_vectors, ["node"])
        .filter(F.col("vec_id") != F.col("query_id"))
        .join(queries.toDF("query_id", "query", "query_norm"), "query_id")
    )
    return top_k_matches(matches.withColumn("score", cosine), k)


def _brute_force_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, dimensions: int, sample_size: int
) -> DataFrame:
    """Compute exact neighbours for up to ``sample_size`` queries in one pass over all vectors."""
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
    query_ids = sample["vec_id"].to_numpy()
    unit_queries = (
        as_matrix(sample["embedding"], dimensions) / sample["norm"].to_numpy()[:, None]
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            norms = batch["norm"].to_numpy()
            scores = unit_queries @ as_matrix(batch["embedding"], dimensions).T / norms
            top_indices = np.argpartition(-scores, min(k, len(ids) - 1), axis=1)[
                :, : k + 1
            ]
            match_query_ids = np.repeat(query_ids, top_indices.shape[1])
            matches = [
                match_query_ids,
                ids[top_indices].ravel(),
                np.take_along_axis(scores, top_indices, axis=1).ravel(),
            ]
            yield pa.record_batch(matches, ["query_id", "vec_id", "score"])

    matches = vectors.mapInArrow(
        search_batches, "query_id long, vec_id long, score double"
    )
    return top_k_matches(matches.filter(F.col("vec_id") != F.col("query_id")), k)


def _recall(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    """Compute recall, counting a tie with the lowest-scoring true neighbour as a hit."""
    thresholds = ground_truth.groupBy("query_id").agg(
        (F.min("score") - _SCORE_TOLERANCE).alias("bar")
    )
    num_expected = ground_truth.count()
    num_hits = (
        neighbours.join(thresholds, "query_id")
        .filter(F.col("score") >= F.col("bar"))
        .count()
    )
    return num_hits / num_expected if num_expected else 1.0


def _with_norms(df: DataFrame) -> DataFrame:
    norm = F.sqrt(_dot(F.col("embedding"), F.col("embedding")))
    return filter_valid_vectors(df).withColumn("norm", norm).filter(F.col("norm") > 0)


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
