"""Exact round-trip tests for tokenization and sequence packing."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm import queries, recipe
from barloom.llm.packing import assemble_sequences, first_fit_decreasing, pack_documents
from barloom.llm.tokenizing import TextEncoder
from tests.llm.corpora import random_text, table, with_conflicting_columns


def tokenizer_file(name: str = recipe.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), capacity):
            pieces.append(
                (doc_id, start, len(ids), as_bytes(ids[start : start + capacity]))
            )
    return pieces


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_selects_same_bin_as_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(zip(*first_fit_decreasing(lengths, 20)))) == expected


EDGE_CASE_FRAGMENTS = [
    *[" ", "\n", "\x01", "\x1c", "\u00a0", "\u0301", "\u030c", "'s", "ΟΣ", "İ", "12"],
    *["J", "Word", "Éß", "ª", ".", ",", "?!", "<|endoftext|>", "<|EndOfText|>"],
]


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer_file(name))
    texts = st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5), max_size=20
    ).map("".join)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(texts, min_size=1, max_size=4))
    def assert_token_ids_match(batch):
        encodings = [tokenizer.encode(text, add_special_tokens=False) for text in batch]
        assert encoder.encode(pa.array(batch)) == [
            as_bytes(encoding.ids) for encoding in encodings
        ]

    assert_token_ids_match()


def test_packs_sample_documents_losslessly_with_little_padding(spark, sample_dir):
    rows = (
        recipe.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pieces = queries.packed_sequences(spark, sample_dir).toPandas()
    actual = pieces[["doc_id", "start", "doc_tokens", "ids_crc32"]].itertuples(
        index=False
    )
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_pieces(rows, 4096)
    ]
    assert sorted(actual) == sorted(expected)

    sequences = pieces.sort_values("offset").groupby("sequence_id")["length"]
    assert (sequences.cumsum().sort_index() == pieces.offset + pieces["length"]).all()
    assert sequences.sum().max() <= 4096 and sequences.sum().mean() > 0.99 * 4096


def test_round_trips_edge_case_rows_and_many_duplicates(spark):
    rows = [(1, None), (2, ""), (None, "no id"), (3, "a " * 63), (4, "a " * 64)]
    rows += [(5, random_text(30_000, 1)), *[(6, random_text(7, 2))] * 300]
    documents = with_conflicting_columns(table(spark, rows))
    packed = pack_documents(
        documents, tokenizer_file(), 2, capacity=64, group_bytes=20_000
    )
    pieces = packed.orderBy("offset").collect()
    actual = Counter((row.doc_id, row.start, row.doc_tokens, row.ids) for row in pieces)
    assert actual == Counter(expected_pieces(rows, 64))
    assert (
        max(
            Counter(row.sequence_id >> 32 for row in pieces if row.doc_id == 6).values()
        )
        < 60
    )

    expected_bytes = {}
    for row in pieces:
        expected_bytes[row.sequence_id] = (
            expected_bytes.get(row.sequence_id, b"") + row.ids
        )
    for sequence in assemble_sequences(packed, pad_id=258).collect():
        length = sum(sequence.lengths)
        padding = [258] * (0 if length.bit_count() == 1 else 64 - length)
        assert sequence.ids == expected_bytes.pop(sequence.sequence_id) + as_bytes(
            padding
        )
    assert not expected_bytes


def test_empty_table(spark):
    assert pack_documents(table(spark, []), tokenizer_file(), 2).count() == 0
