"""Tests for substring deduplication, checked against a brute-force index of all word n-grams."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.phrases import locate_passages, split_anchored_segments
from barloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import random_text, split, table, with_conflicting_columns


def find_duplicate_word_positions(rows, window_size: int) -> list[set[int]]:
    def enumerate_ngrams(doc_id, text):
        words = [] if doc_id is None else split(text)
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    return [
        {
            pos
            for start, ngram in enumerate_ngrams(doc_id, text)
            if min_doc_ids[ngram] < doc_id
            for pos in range(start, start + window_size)
        }
        for doc_id, text in rows
    ]


def assert_matches_brute_force(result, rows, window_size: int) -> None:
    expected = Counter(
        (
            doc_id,
            len(removed),
            *(word for i, word in enumerate(split(text)) if i not in removed),
        )
        for (doc_id, text), removed in zip(
            rows, find_duplicate_word_positions(rows, window_size), strict=True
        )
    )
    assert (
        Counter((row.doc_id, row.n_removed, *split(row.text)) for row in result)
        == expected
    )


TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "b", "ab"]), min_size=4, max_size=25
).map(" ".join)


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_locate_passages_matches_brute_force_within_shard(texts):
    ids = list(range(len(texts)))
    shard = pa.table({"piece": ids, "text": texts, "first_doc": ids, "last_doc": ids})
    actual = [set() for _ in texts]
    for match in locate_passages(shard, 4).to_pylist():
        if match["origin"] < match["piece"]:
            actual[match["piece"]].update(range(match["start"], match["end"]))
    assert actual == find_duplicate_word_positions(list(enumerate(texts)), 4)


@pytest.mark.parametrize("text", [random_text(500, 1), "same " * 500])
def test_segments_cover_each_window_once_and_have_bounded_length(text):
    _, starts, ends = split_anchored_segments(text.encode(), 50)
    window_starts = [
        pos for start, end in zip(starts, ends) for pos in range(start, end - 49)
    ]
    assert window_starts == [*range(451)]
    assert max(ends - starts) < 100


@pytest.mark.parametrize("shard_size", [12, 1024])
def test_matches_brute_force_with_skewed_anchors_across_shard_sizes(spark, shard_size):
    rows = [(n * 37 % 61, random_text(n, n, vocabulary=3)) for n in range(60)]
    result = remove_repeated_passages(table(spark, rows), 6, shard_size).collect()
    assert_matches_brute_force(result, rows, 6)


def test_handles_edge_case_rows(spark, capsys):
    passage = random_text(50, 1)
    short_text = random_text(49, 2)
    long_text = random_text(30_000, 3)
    whitespace_text = f"\n head  line\n{passage.replace(' ', chr(9) + ' ')} tail é \n"
    rows = [
        (None, passage),
        (-5, f"{passage} {short_text} {passage}"),
        (-5, f"other {passage}"),
        *[(2, whitespace_text)] * 2,
        (3, f"x {short_text} y"),
        (4, passage.upper()),
        (5, None),
        (6, ""),
        (7, passage),
        (8, long_text),
        (9, f"new {long_text[-20_000:]}"),
        *((doc_id, "loop " * 300) for doc_id in (10, 11)),
        *((doc_id, "x" * 200_000 + " w" * 60) for doc_id in (12, 13)),
    ]
    documents = with_conflicting_columns(table(spark, rows))
    result = remove_repeated_passages(documents)
    assert result.columns == [*documents.columns, "n_removed"]
    result.filter("n_removed > 0").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    actual = result.collect()
    assert_matches_brute_force(actual, rows, 50)
    texts = {row.doc_id: row.text for row in actual}
    assert [texts[n] for n in (2, 5, 6, 7)] == [
        "\n head  line\ntail é \n",
        None,
        "",
        "",
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).count() == 0
