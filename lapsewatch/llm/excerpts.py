"""Executor-side repeated window detection: split texts into excerpts and compare them using merged BWTs.

A *window* is any substring of the minimum repeat length. Its *anchor* is its minimizer: the substring of a fixed,
shorter length with the lowest hash. Identical windows have the same anchor at the same offset, called the *lead*.
An *excerpt* covers the consecutive windows of a text that share an anchor, so each window is in exactly one excerpt.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from lapsewatch.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_sequence_ids,
    slice_by_weight,
    concat_ranges,
    run_offsets,
    run_totals,
)
from lapsewatch.llm.batches import matrix_to_binary, flatten_bytes, row_sizes
from lapsewatch.llm.bwt import merge, transform
from lapsewatch.llm.words import WHITE_SPACE, find_word_spans

SYMBOL_BYTES = 8
SHARD_SYMBOLS = 1 << 14
_POSITION_BITS = 17
_HASH_BASE = 0x9E3779B97F4A7C15


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values. ``width`` must be a power of two."""
    for power in range(width.bit_length() - 1):
        values = np.minimum(values[: -(1 << power)], values[1 << power :])
    return values


class ExcerptExtractor:
    """Splits texts into excerpts using windows of ``window`` bytes, each with ``reach`` candidate anchors."""

    def __init__(self, window: int, reach: int):
        self._window, self._reach = window, reach
        self._step = (1 << _POSITION_BITS) - reach
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(self._step + window, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each window's anchor and the rolling hash at every position."""
        anchor_length = self._window - self._reach + 1
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        ) * self._inverse_powers[: len(prefix_sums) - anchor_length]
        position_mask = np.uint64((1 << _POSITION_BITS) - 1)
        minimizers = _sliding_minimum(
            hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64),
            self._reach,
        )
        return (minimizers & position_mask).view(np.int64), hashes

    def cut(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield batches of excerpts as ``(text indices, excerpt columns)``.

        ``route`` is the anchor hash and ``digest`` is the excerpt hash. Consecutive identical excerpts, as found in
        periodic text, are run-length encoded: ``copies`` is their count and ``stretch`` is the byte offset from the
        first to the last.
        """
        data, text_offsets = flatten_bytes(texts)
        view = memoryview(data)
        for chunk_start in range(0, len(data) - self._window + 1, self._step):
            anchors, hashes = self._anchors(
                data[chunk_start : chunk_start + self._step + self._window - 1]
            )
            boundaries = (
                np.concatenate([text_offsets, text_offsets - self._window + 1])
                - chunk_start
            )
            splits = (
                np.union1d(
                    run_offsets(anchors),
                    boundaries[(boundaries > 0) & (boundaries < len(anchors))],
                )
                + chunk_start
            )
            starts, ends = splits[:-1], splits[1:] + self._window - 1
            text_indices = np.searchsorted(text_offsets, starts, "right") - 1
            in_bounds = ends <= text_offsets[text_indices + 1]
            starts, ends, text_indices = (
                starts[in_bounds],
                ends[in_bounds],
                text_indices[in_bounds],
            )
            digests = b"".join(
                [
                    xxh3_128_digest(view[start:end])
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
            )
            digests = np.frombuffer(digests, np.uint64).reshape(-1, 2)
            runs = run_offsets(text_indices, *digests.T)
            first, last = runs[:-1], runs[1:] - 1
            excerpt_anchors = anchors[starts[first] - chunk_start]
            yield text_indices[first], {
                "start": starts[first] - text_offsets[text_indices[first]],
                "size": ends[first] - starts[first],
                "lead": excerpt_anchors + chunk_start - starts[first],
                "stretch": starts[last] - starts[first],
                "copies": np.diff(runs),
                "route": hashes[excerpt_anchors].view(np.int64),
                "digest": matrix_to_binary(digests[first]),
            }


def extract_word_excerpts(
    texts: pa.Array, n_words: int, window: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Like ``ExcerptExtractor.cut``, but for n-grams of ``n_words`` words that are shorter than ``window`` bytes.

    Each anchor is a shorter n-gram, hashed on the first eight bytes of each word. Identical n-grams therefore have
    the same ``route``, but a shared route does not imply a match.
    """
    data, text_offsets = flatten_bytes(texts)
    raw = data.tobytes()
    starts, lengths = find_word_spans(raw, text_offsets, WHITE_SPACE)
    word_to_text = lengths_to_sequence_ids(
        np.diff(np.searchsorted(starts, text_offsets))
    )
    ends = (starts + lengths)[n_words - 1 :]
    ngram_indices = np.flatnonzero(
        (word_to_text[: len(ends)] == word_to_text[n_words - 1 :])
        & (ends - starts[: len(ends)] < window)
    )
    if not len(ngram_indices):
        return

    n_candidates = 1 << max(1, 2 * n_words // 3).bit_length() - 1
    anchor_length = n_words - n_candidates + 1
    position_mask = np.uint64(0xFFFFFFFF)
    uint64_view = np.ndarray(len(raw), "<u8", raw + bytes(SYMBOL_BYTES), strides=1)
    excess_bits = 8 * np.maximum(SYMBOL_BYTES - lengths, 0).astype(np.uint64)
    prefix_sums = np.zeros(len(starts) + 1, np.uint64)
    np.cumsum(splitmix64(uint64_view[starts] << excess_bits), out=prefix_sums[1:])
    hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
    minimizers = _sliding_minimum(
        hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64), n_candidates
    )
    anchors = (minimizers & position_mask).view(np.int64)

    runs = run_offsets(anchors[ngram_indices])
    first = ngram_indices[runs[:-1]]
    last = ngram_indices[runs[1:] - 1]
    text_indices = word_to_text[first]
    anchor_hashes = hashes[anchors[first]].view(np.int64)
    yield text_indices, {
        "start": starts[first] - text_offsets[text_indices],
        "end": ends[last] - text_offsets[text_indices],
        "route": anchor_hashes,
    }


def contained_in_spans(
    spans: pa.Array, text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the ranges ``[start, end)`` that are fully contained in a single span.

    Ranges index into the concatenated texts delimited by ``text_offsets``. ``spans`` holds one sorted, non-overlapping
    list per text, relative to the start of that text. Null lists are treated as empty.
    """
    base_offsets = np.repeat(text_offsets[:-1], row_sizes(spans))
    span_starts, span_ends = (
        spans.flatten().field(field_name).to_numpy() + base_offsets
        for field_name in ("start", "end")
    )
    return (
        ends <= np.append(0, span_ends)[np.searchsorted(span_starts, starts, "right")]
    )


def find_repeated_windows(
    excerpts: pa.Array, anchor_offsets: np.ndarray, counts: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the spans ``(excerpt, start, end)`` covered by windows that occur at least twice in the excerpts.

    ``counts`` is the number of occurrences of each excerpt. Identical windows have the same anchor offset, so the
    excerpts are encoded as eight-byte symbols aligned to the anchor. Windows whose full symbols match form an interval
    of the merged BWT. Their remaining leading and trailing bytes are then compared directly.
    """
    data, byte_offsets = flatten_bytes(excerpts)
    uint64_view = np.ndarray(len(data) - SYMBOL_BYTES + 1, np.uint64, data, strides=1)
    aligned_starts = byte_offsets[:-1] + anchor_offsets % SYMBOL_BYTES
    n_symbols = (byte_offsets[1:] - aligned_starts) // SYMBOL_BYTES
    symbol_offsets = lengths_to_offsets(n_symbols + 1)
    excerpt_ids = lengths_to_sequence_ids(n_symbols + 1)
    positions = aligned_starts[excerpt_ids] + SYMBOL_BYTES * (
        np.arange(len(excerpt_ids)) - symbol_offsets[excerpt_ids]
    )
    symbols = excerpt_ids.copy()
    non_sentinel_indices = concat_ranges(symbol_offsets[:-1], n_symbols)
    symbols[non_sentinel_indices] = (
        len(excerpts)
        + np.unique(uint64_view[positions[non_sentinel_indices]], return_inverse=True)[
            1
        ]
    )

    depth = (window - SYMBOL_BYTES + 1) // SYMBOL_BYTES
    shards = [
        transform(symbols, symbol_offsets[shard_slice.start : shard_slice.stop + 1])
        for shard_slice in slice_by_weight(n_symbols + 1, SHARD_SYMBOLS)
    ]
    merged, lcp = merge(shards, depth)
    interval_ids = np.cumsum(lcp < depth)
    is_candidate = run_totals(counts[excerpt_ids[merged.suffixes]], interval_ids) > 1
    suffixes = merged.suffixes[is_candidate]
    interval_ids = interval_ids[is_candidate]
    excerpt_ids = excerpt_ids[suffixes]
    positions = positions[suffixes]

    is_repeated = np.zeros(len(data) + 1, bool)
    for shift in range(SYMBOL_BYTES):
        starts = positions - shift
        valid_indices = np.flatnonzero(
            (starts >= byte_offsets[excerpt_ids])
            & (starts + window <= byte_offsets[excerpt_ids + 1])
        )
        boundary_offsets = (0, window - 2 * SYMBOL_BYTES, window - SYMBOL_BYTES)
        keys = [
            *(
                uint64_view[starts[valid_indices] + offset]
                for offset in boundary_offsets
            ),
            interval_ids[valid_indices],
        ]
        order = np.lexsort(keys)
        is_duplicate = (
            run_totals(
                counts[excerpt_ids[valid_indices[order]]], *(key[order] for key in keys)
            )
            > 1
        )
        is_repeated[starts[valid_indices[order[is_duplicate]]] + 1] = True

    run_starts, run_ends = (
        np.flatnonzero(is_repeated[1:] != is_repeated[:-1]).reshape(-1, 2).T
    )
    run_excerpt_ids = np.searchsorted(byte_offsets, run_starts, "right") - 1
    return (
        run_excerpt_ids,
        run_starts - byte_offsets[run_excerpt_ids],
        run_ends - 1 + window - byte_offsets[run_excerpt_ids],
    )
