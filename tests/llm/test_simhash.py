"""Tests for SimHash fingerprints and connected components, checked against brute-force Python."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from barloom.llm import queries, recipe
from barloom.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.llm.corpora import random_text, split, table, with_conflicting_columns


def fingerprint(text: str | None) -> int:
    words = split(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def components(nodes, edges) -> dict[int, frozenset[int]]:
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in groups[src]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def find_pairs_within_hamming_distance(values, radius: int) -> list[tuple[int, int]]:
    pairs = combinations(set(values), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_tiling_preserves_components_for_chains_and_dense_clusters(spark, radius):
    rng = random.Random(radius)
    values = [0, 1, -1, -(2**63), *(rng.getrandbits(11) for _ in range(300))]
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values.append(value - 2**63)
    fingerprints = table(spark, [(value,) for value in values], "fingerprint long")
    edges = find_hamming_edges(
        fingerprints, radius, shard_size=100, tile_size=16
    ).collect()
    assert components(values, edges) == components(
        values, find_pairs_within_hamming_distance(values, radius)
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    documents = recipe.read_table(spark, sample_dir, "documents").collect()
    fingerprints = {row.doc_id: fingerprint(row.text) for row in documents}
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    groups = components(min_doc_ids, find_pairs_within_hamming_distance(min_doc_ids, 2))
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == [
        (doc_id, f"{value:016x}", min(min_doc_ids[member] for member in groups[value]))
        for doc_id, value in sorted(fingerprints.items())
    ]


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    long_text = random_text(70_000, 1)
    cases = [
        (4, None, 3),
        (3, "", 3),
        (None, " \x0b\n", 3),
        (5, "ONE\tTwo", 5),
        (6, "one two", 5),
        (7, "É a", 7),
        (8, "é a", 8),
        (9, "four words tie bits", 9),
        (9, "four words tie bits", 9),
        (None, "alone", None),
        (11, long_text, -10),
        (-10, long_text + " more", -10),
    ]
    documents = with_conflicting_columns(table(spark, cases))
    actual = near_duplicate_groups(documents).collect()
    assert Counter(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == Counter((doc_id, fingerprint(text), group) for doc_id, text, group in cases)
    deduplicated = drop_near_duplicates(documents).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [3, 5, 7, 8, 9, None, -10]
    )
    assert set(deduplicated) <= set(documents.collect())


def test_empty_table(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0


def test_deduplication_shuffles_texts_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(table(session, [(1, "one"), (2, "two")])).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(identity") == 2


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [
        (7, random_text(20, 0), source) for source in ("web", None, "books", "news")
    ]
    results = []
    for ordered_rows in (rows, rows[::-1]):
        documents = table(
            spark, ordered_rows, "doc_id long, text string, source string"
        )
        tagged = documents.selectExpr("*", "map(1, source) AS tags")
        results.append(drop_near_duplicates(tagged).collect())
    assert len(results[0]) == 1 and results[0] == results[1]
