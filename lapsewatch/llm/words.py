"""Split a batch of texts into dictionary-encoded words or pre-tokens, so each distinct value is processed once."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lapsewatch.llm.arrays import lengths_to_offsets
from lapsewatch.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    python_values,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
MEMO_BYTES = 96 << 20
_MEMO_ENTRY_BYTES = 150


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode the words, assigning codes in order of first appearance."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def find_word_spans(
    raw: bytes, text_offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every word in concatenated texts delimited by ``text_offsets``."""
    is_word_byte = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.concatenate(
        [[False], is_word_byte[1:] & is_word_byte[:-1], [False]]
    )[: len(raw) + 1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return starts, np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts


def split_words(texts: pa.Array, separators: bytes, lowercase: bool = True) -> Words:
    """Split texts into words on the bytes in ``separators``, optionally lowercasing ASCII letters."""
    data, text_offsets = flatten_bytes(texts)
    raw = data.tobytes().lower() if lowercase else data.tobytes()
    starts, lengths = find_word_spans(raw, text_offsets, separators)
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    return Words.of(
        binary_array(word_bytes, lengths_to_offsets(lengths)),
        np.searchsorted(starts, text_offsets),
    )


def split_pretokens(texts: pa.Array, split_mask: np.ndarray) -> Words:
    """Split texts losslessly between adjacent bytes ``a`` and ``b`` wherever ``split_mask[a, b]`` is true.

    Never splits after a non-ASCII character that might be whitespace, since one byte is not enough to identify it.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.of(
        binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)
    )


class PretokenCache:
    """Cache of a batch function's results by pre-token, limited to about ``MEMO_BYTES`` of memory.

    Common words appear early, so a full cache keeps its entries and stops adding new ones. It is cleared only when
    most of a batch misses the cache, as happens when the language changes.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        self._compute = compute
        self._known = {}
        self._size = 0

    def __call__(self, distinct_pretokens: pa.Array) -> list:
        """Return the result for each pre-token, computing only the cache misses."""
        pretokens = python_values(distinct_pretokens)
        values = list(map(self._known.get, pretokens))
        misses = [
            pretoken for pretoken, value in zip(pretokens, values) if value is None
        ]
        if not misses:
            return values
        computed = list(self._compute([pretoken.decode() for pretoken in misses]))
        if self._size > MEMO_BYTES and 2 * len(misses) > len(pretokens):
            self._known, self._size = {}, 0
        if self._size <= MEMO_BYTES:
            self._known.update(zip(misses, computed, strict=True))
            self._size += _MEMO_ENTRY_BYTES * len(misses) + 3 * sum(map(len, misses))
        computed_iter = iter(computed)
        return [next(computed_iter) if value is None else value for value in values]


def expand_token_ids(
    words: Words, packed_ids: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and offsets of the full texts, given the packed 32-bit ids of each distinct word."""
    lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
    ids_by_word = list_array(
        np.frombuffer(b"".join(packed_ids), np.int32), lengths_to_offsets(lengths)
    )
    ids, word_offsets = flatten_lists(ids_by_word.take(words.codes))
    return ids, word_offsets[words.offsets]
