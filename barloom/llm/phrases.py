"""Executor-side text processing for substring deduplication.

A window is a fixed number of consecutive words. Its anchor is the minimum hash of the shorter
n-grams inside it (Schleimer et al., "Winnowing", 2003), so equal windows have equal anchors. A
segment is a run of consecutive windows with the same anchor.
"""

import re
from collections.abc import Callable, Iterable
from itertools import compress, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WORD_AND_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LETTERS_PER_WORD = 2


def split_anchored_segments(text: bytes, window: int) -> np.ndarray:
    """Return a 3 x N array with the anchor, start and end word offset of each segment.

    Every window belongs to exactly one segment, and a segment has fewer than ``2 * window`` words.
    """
    words = text.split()
    if len(words) < window:
        return np.empty((3, 0), np.int64)
    ngram_size = -(-window // 3)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    anchors = _sliding_reduce(
        _sliding_reduce(hashes, ngram_size, _combine_hashes),
        window - ngram_size + 1,
        np.minimum,
    )

    positions = np.arange(len(anchors))
    anchor_changed = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    starts = np.flatnonzero(
        (positions - np.maximum.accumulate(positions * anchor_changed)) % window == 0
    )
    ends = np.append(starts[1:], len(anchors)) + window - 1
    return np.array([anchors[starts].view(np.int64), starts, ends])


def locate_passages(shard: pa.Table, window: int) -> pa.Table:
    """Find a shard's repeated passages and locate their occurrences with Aho-Corasick.

    Each input row has a ``piece`` id, a ``text`` of space-joined words, and the ``first_doc`` and
    ``last_doc`` that contain it. Returns one row per occurrence: ``piece``, the ``start`` and
    ``end`` word offsets, and ``origin``, the smallest id of a document containing the passage.
    """
    shard = shard.sort_by("first_doc")
    word_lists = pc.split_pattern(shard["text"].combine_chunks(), " ")
    word_ids = (
        word_lists.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    offsets = word_lists.offsets.to_numpy()
    encoded_words = _encode_word_ids(word_ids)

    def get_encoded_span(start: int, end: int) -> str:
        return encoded_words[start * _LETTERS_PER_WORD : end * _LETTERS_PER_WORD]

    automaton = ahocorasick.Automaton()
    doc_id_bounds = shard["first_doc"].to_numpy(), shard["last_doc"].to_numpy()
    for start, end, origin in _find_repeated_passages(
        word_ids, offsets, *doc_id_bounds, window
    ):
        automaton.add_word(get_encoded_span(start, end), (end - start, origin))
    automaton.make_automaton()

    matches = []
    for piece_index, piece_bounds in enumerate(
        pairwise(offsets.tolist()) if len(automaton) else ()
    ):
        for last_char_index, (length, origin) in automaton.iter(
            get_encoded_span(*piece_bounds)
        ):
            end = (last_char_index + 1) // _LETTERS_PER_WORD
            matches.append((piece_index, end - length, end, origin))
    piece_indices, *span_columns = np.array(matches, np.int64).reshape(-1, 4).T
    return pa.table(
        [shard["piece"].take(piece_indices), *span_columns],
        ["piece", "start", "end", "origin"],
    )


def remove_spans(text: bytes, spans: Iterable[dict]) -> tuple[bytes, int]:
    """Return the text without the words in ``spans``, and the number of words removed.

    The remaining words keep their original spacing.
    """
    words = _WORD_AND_WHITESPACE_PATTERN.findall(text)
    keep_mask = np.ones(len(words), bool)
    for span in spans:
        keep_mask[span["start"] : span["end"]] = False
    cleaned = text[: len(text) - len(text.lstrip())] + b"".join(
        compress(words, keep_mask.tolist())
    )
    return cleaned if keep_mask[-1] else cleaned.rstrip(), int(
        np.count_nonzero(~keep_mask)
    )


def _find_repeated_passages(
    word_ids: np.ndarray,
    offsets: np.ndarray,
    first_doc: np.ndarray,
    last_doc: np.ndarray,
    window: int,
) -> list[list[int]]:
    """Return the start, end and origin of each passage that occurs in more than one document.

    Windows that only ever occur consecutively are merged into one passage. This keeps the
    automaton small, while every occurrence of a window is still covered by a match of its passage.
    """
    piece_indices = np.repeat(np.arange(len(first_doc)), np.diff(offsets))
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + window <= offsets[1:][piece_indices]
    )
    piece_indices = piece_indices[starts]
    _, first_indices, window_ids, counts = np.unique(
        _sliding_reduce(word_ids, window, _assign_pair_ids)[starts],
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    origins = first_doc[piece_indices[first_indices]]
    is_repeated = (
        np.bincount(window_ids, last_doc[piece_indices] > origins[window_ids]) > 0
    )

    next_ids = np.append(
        np.where(piece_indices[1:] == piece_indices[:-1], window_ids[1:], -1), -1
    )
    successor = next_ids[first_indices]
    has_unique_successor = (successor >= 0) & (
        np.bincount(window_ids, next_ids != successor[window_ids]) == 0
    )
    merges_with_next = has_unique_successor & (counts[successor] == counts)
    is_passage_start = is_repeated.copy()
    is_passage_start[successor[merges_with_next]] = False

    heads = np.sort(first_indices[is_passage_start])
    tails = np.sort(first_indices[is_repeated & ~merges_with_next])
    return np.transpose(
        [starts[heads], starts[tails] + window, origins[window_ids[heads]]]
    ).tolist()


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two sub-windows that cover it."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _GOLDEN_RATIO + right
    return (mixed ^ (mixed >> 29)) * _GOLDEN_RATIO


def _assign_pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a collision-free integer id to each distinct ``(left, right)`` pair."""
    return np.unique(left << 32 | right, return_inverse=True)[1]


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode each word id as two characters from disjoint ranges, so matches align with words.

    This also makes the automaton's size independent of word length.
    """
    code_points = np.column_stack([257 + (word_ids >> 8), 1 + (word_ids & 255)])
    return code_points.astype("<u4").tobytes().decode("utf-32-le")
