"""Encode tokens and n-grams for the quality language model as 64-bit hashes, so that no vocabulary is needed.

Words are whitespace-delimited, can be of any length, and keep their case and punctuation.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewatch.llm.arrays import splitmix64, lengths_to_sequence_ids, concat_ranges
from lapsewatch.llm.batches import flatten_bytes

BEGIN, END, UNKNOWN = 1, 2, 3
EMPTY_NGRAM_HASH = 42
_PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F], np.uint64)
_PADDING = b" " * 8


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash whole words in 8-byte chunks. ``data`` must have at least seven bytes of padding after the last word."""
    windows = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def read_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        # Words contain no spaces, so only the shifted-in bytes are zero and chunks of different lengths never collide.
        return (windows[positions] ^ int.from_bytes(_PADDING)) << (
            64 - 8 * np.minimum(n_remaining, 8)
        ).view(np.uint64)

    hashes = read_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunk_hashes = splitmix64(
        read_chunks(starts[word_indices] + offsets, lengths[word_indices] - offsets)
        + offsets.view(np.uint64) * _PRIMES[0]
    )
    np.add.at(hashes, word_indices, chunk_hashes)
    return splitmix64(hashes).view(np.int64)


def tokenize(texts: pa.Array, mark_loops: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts and each text's offset into them.

    An n-gram model assigns high probability to repetitions of a common word. To counter this, ``mark_loops`` replaces
    any word that equals both preceding words with ``UNKNOWN``, a token that never occurs in training.
    """
    padding, separator = (
        pa.scalar(value, pa.large_binary()) for value in (_PADDING, b"")
    )
    data, byte_offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), padding, separator)
    )
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    tokens = _hash_words(data, starts, ends - starts)
    offsets = np.searchsorted(starts, byte_offsets)
    if mark_loops:
        is_repeat = np.append(tokens == np.roll(tokens, 1), False)
        is_repeat[offsets] = False
        tokens[1:][is_repeat[1:-1] & is_repeat[:-2]] = UNKNOWN
    return tokens, offsets


def build_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram ending at each token and at each text's ``END``, along with the index of its text.

    The n-grams are returned as ``order`` token columns, last token first. Texts are left-padded with ``BEGIN``.
    """
    columns = [np.insert(tokens, offsets[1:], END)]
    text_starts = offsets[:-1] + np.arange(len(offsets) - 1)
    for _ in range(order - 1):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][text_starts] = BEGIN
    return columns, lengths_to_sequence_ids(np.diff(offsets) + 1)


def _extend_hashes(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Mix one more token into each hash key. Tokens are already hashes, so one mixing round is enough."""
    keys = keys * _PRIMES[:1] + tokens.view(np.uint64)
    keys ^= keys >> 32
    keys *= _PRIMES[1]
    return keys


def hash_suffixes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash every suffix of the n-grams, returning all length-1 suffixes first, then length-2, and so on."""
    _, *keys = accumulate(columns, _extend_hashes, initial=np.uint64(EMPTY_NGRAM_HASH))
    return np.concatenate(keys).view(np.int64)


def hash_ngrams(
    columns: Sequence[np.ndarray], suffix_hashes: np.ndarray | None = None
) -> np.ndarray:
    """Hash full n-grams as ``hash_suffixes`` does. The tokens in ``columns`` precede any already hashed suffixes."""
    seeds = (
        np.uint64(EMPTY_NGRAM_HASH)
        if suffix_hashes is None
        else suffix_hashes.view(np.uint64)
    )
    return reduce(_extend_hashes, columns, seeds).view(np.int64)
