"""Tests for block-max top-k search, checked against exhaustive scoring."""

import math

import numpy as np
import pytest

from barloom.llm.block_index import BlockIndex
from barloom.llm.top_k import ShardedIndex, top_k
from tests.llm.corpora import embeddings, with_conflicting_columns


def brute_force_top_k(
    weights: dict[int, list[int]], query_ids, k: int
) -> list[tuple[int, ...]]:
    results = []
    for query_id in sorted(query_ids):
        scores = [
            (-sum(a * b for a, b in zip(weights[query_id], vector)), vec_id)
            for vec_id, vector in weights.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return results


def search(matrix: np.ndarray, query_ids: np.ndarray, k: int) -> BlockIndex:
    index = BlockIndex(np.arange(len(matrix)), matrix, block_size=8)
    expected = brute_force_top_k(
        dict(enumerate(matrix.tolist())), query_ids.tolist(), k
    )
    actual = index.search(query_ids, matrix[query_ids], k).T.tolist()
    assert actual == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]
    return index


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_matches_brute_force_with_signed_weights_and_ties(spread):
    matrix = np.random.default_rng(spread).integers(-spread, spread + 1, size=(203, 3))
    search(matrix, np.arange(0, 203, 7), k=10)


def test_prunes_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.integers(-100, 100, size=(50, 16)), 16, axis=0)
    index = search(
        centroids + rng.integers(-5, 5, size=centroids.shape),
        np.arange(0, 800, 40),
        k=10,
    )
    assert index.blocks_scored < 0.1 * 20 * 100


def test_scores_are_exact_when_bounds_exceed_64_bits():
    matrix = np.array([[2**40, 2**40], [2**20 + 1, 3], [-(2**20), 1], [0, 0]])
    search(matrix, np.array([0, 1]), k=5)


def test_score_threshold_prunes_lower_blocks_and_keeps_ties():
    index = BlockIndex(np.arange(30), np.arange(30)[:, None], block_size=4)
    actual = index.search(
        np.array([-1, -2]), np.array([[10], [10]]), 5, floors=[280, 1000]
    )
    assert actual.T.tolist() == [[-1, 29, 290], [-1, 28, 280]]
    assert index.blocks_scored == 1


def test_low_score_threshold_still_excludes_padding_and_self_matches():
    index = BlockIndex(np.arange(2), np.array([[1], [2]]), block_size=4)
    assert index.search(np.array([0]), np.array([[1]]), 5, floors=[-99]).T.tolist() == [
        [0, 1, 2]
    ]


def test_routes_queries_only_to_relevant_shards(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centroids = np.repeat(100 * np.eye(20, dtype=int), 40, axis=0)
    weights = dict(
        enumerate((centroids + rng.integers(-3, 4, size=centroids.shape)).tolist())
    )
    documents = embeddings(
        spark, [(n, list(map(float, vector))) for n, vector in weights.items()]
    )
    probe_counts = []
    original_search = ShardedIndex.search

    def search_spy(index, probes, k):
        probe_counts.append(probes.count())
        return original_search(index, probes, k)

    monkeypatch.setattr(ShardedIndex, "search", search_spy)
    monkeypatch.setattr("barloom.llm.top_k._SHARDS_AT_ONCE", 8)
    result = top_k(
        documents, documents.filter("vec_id % 25 = 0"), 5, shard_size=20, batch_size=2
    )
    assert sorted(result.collect()) == brute_force_top_k(weights, range(0, 800, 25), 5)
    assert sum(probe_counts) < 0.2 * 32 * 41


def test_handles_edge_case_rows_across_shards_and_batches(spark):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.normal(size=(150, 4)).tolist(), -20))
    vectors |= {vec_id: vectors[0] for vec_id in range(200, 260)}
    vectors |= {300: [0.0] * 4, 310: [], 320: [-0.0001, 2.0]}
    invalid = [None, [1.0, None, 1.0, 1.0], [math.nan] * 4, [-math.inf] * 4]
    rows = [*vectors.items(), (10, vectors[10]), (None, [9.0] * 4)]
    rows += [(400 + 10 * i, vector) for i, vector in enumerate(invalid)]
    documents = with_conflicting_columns(embeddings(spark, rows))
    queries = documents.filter("vec_id % 10 = 0")
    result = top_k(
        documents, queries, 10, scale=1024, shard_size=50, batch_size=8, block_size=4
    )
    weights = {
        n: [math.floor(1024 * x) for x in vector] for n, vector in vectors.items()
    }
    assert sorted(result.collect()) == brute_force_top_k(
        weights, [n for n in weights if n % 10 == 0], 10
    )


def test_handles_empty_input_and_fewer_than_k_documents(spark):
    documents = embeddings(spark, [(0, [2.0]), (1, [-3.0])])
    assert sorted(top_k(documents, documents, 10).collect()) == [
        (0, 1, 1, -6),
        (1, 1, 0, -6),
    ]
    assert top_k(embeddings(spark, []), documents, 10).count() == 0
    assert top_k(documents, embeddings(spark, []), 10).count() == 0


def test_probes_all_shards_when_first_shard_has_fewer_than_k_documents(spark):
    weights = {0: [5], 1: [9], 2: [-7], 3: [], 4: [-8]}
    documents = embeddings(
        spark, [(n, list(map(float, vector))) for n, vector in weights.items()]
    )
    result = top_k(documents, documents, 4, shard_size=2)
    assert sorted(result.collect()) == brute_force_top_k(weights, weights, 4)
