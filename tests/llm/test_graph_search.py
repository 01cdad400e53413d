"""Tests for NN-descent graph construction and search, checked against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.llm import queries, recipe
from barloom.llm.graph_search import nearest_neighbours
from barloom.llm.neighbour_graph import build_graph, vector_node_id
from tests.llm.corpora import embeddings, with_conflicting_columns


def cosine_similarities(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(matrix))


def test_nn_descent_converges_from_poor_initial_edges(spark):
    matrix = np.random.default_rng(0).normal(size=(600, 6))
    vectors = embeddings(spark, list(enumerate(matrix.tolist())))
    ids = dict(vectors.select(vector_node_id(F.col("embedding")), "vec_id").collect())
    graph = build_graph(vectors, 6, degree=12, cell_size=8).collect()
    nearest = np.argsort(-cosine_similarities(matrix))[:, :12]
    hits = [
        np.isin(nearest[ids[row.node]], [ids[n] for n in row.neighbours])
        for row in graph
    ]
    assert len(graph) == 600 and np.mean(hits) > 0.97
    assert max(len(row.neighbours) for row in graph) <= 24


def test_sample_queries_meet_recall_target_with_exact_scores(spark, large_sample_dir):
    vectors = (
        recipe.read_table(spark, large_sample_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    scores = cosine_similarities(np.array([row.embedding for row in vectors]))
    actual = sorted(queries.similar_embeddings(spark, large_sample_dir).collect())
    query_ids = range(0, len(vectors), 50)
    assert [row[:2] for row in actual] == [
        (qid, rank) for qid in query_ids for rank in range(1, 6)
    ]
    expected_scores = [scores[row.query_id, row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(expected_scores, abs=1e-14)
    assert (
        np.mean([row.vec_id in np.argsort(-scores[row.query_id])[:5] for row in actual])
        >= 0.95
    )


def test_handles_duplicates_invalid_vectors_and_unindexed_queries(spark):
    rows = [(vec_id, [1.0, 1.0, 0.0]) for vec_id in range(100, 400)]
    rows += [
        (1, [1.0]),
        (2, [0.0, 0.0, -2.0]),
        (2, [0.0, 0.0, -2.0]),
        (None, [1.0, 1.0, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [math.nan] * 3,
        [math.inf, 1.0, 0.0],
    ]
    vectors = with_conflicting_columns(
        embeddings(spark, rows + list(enumerate(invalid, 10)))
    )
    query_rows = [
        (101, [1.0, 1.0, 0.0]),
        (900, [0.1, 0.0, -1.0]),
        (12, [0.0] * 3),
        (10, None),
    ]
    actual = sorted(
        nearest_neighbours(vectors, embeddings(spark, query_rows), k=3).collect()
    )
    assert [(row.query_id, row.vec_id) for row in actual] == [
        *((101, vec_id) for vec_id in (100, 102, 103)),
        *((900, vec_id) for vec_id in (2, 1, 100)),
    ]


@pytest.mark.parametrize(
    "ids, expected", [([], []), ([0, 1], [(0, 1, 1, 1), (1, 1, 0, 1)])]
)
def test_handles_empty_input_and_fewer_than_k_candidates(spark, ids, expected):
    vectors = embeddings(spark, [(vec_id, [2.0]) for vec_id in ids])
    assert sorted(nearest_neighbours(vectors, vectors, k=5).collect()) == expected
