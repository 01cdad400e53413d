"""Batch tokenization that encodes each distinct word only once when that gives identical ids."""

from collections.abc import Callable
from functools import cached_property
from itertools import batched, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_DTYPE = np.dtype("<u4")

_PROBE_TEXT = " One, two;  it's\tTHE\n\n3 4 . ! Naïve?!\r\nof the:\x0b\x0cend. "
_PUNCTUATION = ".,;:!?"
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_SEPARATOR = "\x01"
_WORD_BATCH_SIZE = 64
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 32


class TextEncoder:
    """Wrapper around a Hugging Face ``tokenizers`` tokenizer that is serialized with the tasks.

    The tokenizer file is read once, on the driver. Special tokens are never added, and
    truncation and padding are disabled.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_bytes()
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian uint32 bytes. Null texts have no tokens."""
        texts = texts.fill_null("")
        if not self._works_word_by_word:
            return [self._ids(text.as_py()).tobytes() for text in texts]
        return self._word_by_word(texts).to_pylist()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_word_by_word(self) -> bool:
        """Whether the tokenizer drops whitespace, ignores case and splits before punctuation."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([_PROBE_TEXT, *(token.content for token in added_tokens)])
        if len(self._ids(_SEPARATOR)) != 1:
            return False
        return (
            self._word_by_word(pa.array([probe]))[0].as_py()
            == self._ids(probe).tobytes()
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE)

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(
            texts,
            lambda words: _encode_by_word(_normalize_words(words), self._encode_words),
        )

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(self._remembered.get, words))
        cache_misses = [
            word for word, ids in zip(words, cached_ids, strict=True) if ids is None
        ]
        new_ids = [
            ids
            for batch in batched(cache_misses, _WORD_BATCH_SIZE)
            for ids in self._in_one_call(batch)
        ]

        cacheable = (
            pair
            for pair in zip(cache_misses, new_ids)
            if len(pair[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        self._remembered.update(
            islice(cacheable, _WORD_CACHE_SIZE - len(self._remembered))
        )
        new_ids_iter = iter(new_ids)
        return pa.array(
            [next(new_ids_iter) if ids is None else ids for ids in cached_ids],
            pa.binary(),
        )

    def _in_one_call(self, words: tuple[str, ...]) -> list[bytes]:
        """Tokenize a batch of words in one call, with a separator after each word.

        Falls back to one call per word if any word also produces the separator's token id.
        """
        ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        separator_offsets = (
            np.flatnonzero(ids == ids[-1]) * TOKEN_DTYPE.itemsize
        ).tolist()
        if len(separator_offsets) != len(words):
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        width = TOKEN_DTYPE.itemsize
        return [
            packed[prev_sep + width : next_sep]
            for prev_sep, next_sep in pairwise([-width, *separator_offsets])
        ]


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once, then concatenate the token ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,`` so case and punctuation variants are tokenized once."""
    lowercased = pc.ascii_lower(words)
    stripped = pc.ascii_rtrim(lowercased, _PUNCTUATION)
    normalized = pc.binary_join_element_wise(
        stripped, pc.utf8_ltrim(lowercased, _LETTERS), " "
    )
    return pc.if_else(
        pc.match_substring_regex(lowercased, _PLAIN_WORD_PATTERN), normalized, words
    )
