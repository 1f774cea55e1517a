"""Index construction and phrase search for one segment of a positional inverted index."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewatch.llm.arrays import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    slice_by_weight,
    concat_ranges,
)
from lapsewatch.llm.words import NOT_ALPHANUMERIC, split_words

_MISSING_WORD_ID = -1
_POSITION_SENTINEL = 1 << 32
_CANDIDATE_BATCH_SIZE = 1 << 19


def build_inverted_index(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    """Build a segment with ``n_words`` per text, the ``terms``, their ``frequencies`` and concatenated ``postings``.

    A posting is a word position within the segment. Each posting list is sorted in ascending order.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    postings = np.sort(
        words.codes.astype(np.int64) * _POSITION_SENTINEL + np.arange(len(words.codes))
    ).astype(np.int32)
    n_words = np.diff(words.offsets).astype(np.int32)
    frequencies = np.bincount(words.codes).astype(np.int32)
    return {
        "n_words": n_words,
        "terms": words.distinct,
        "frequencies": frequencies,
        "postings": postings,
    }


class Phrases(NamedTuple):
    """Phrase queries. ``words[i]`` is a phrase from item ``items[i]``, as indices into ``terms``, padded if short."""

    terms: pa.Array
    items: np.ndarray
    words: np.ndarray

    @classmethod
    def of_windows(cls, texts: pa.Array, window: int) -> "Phrases":
        """Extract each item's distinct n-grams of ``window`` words. A shorter, non-empty item becomes one phrase."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        n_words = np.diff(words.offsets)
        n_windows = np.maximum(n_words - window + 1, n_words > 0)
        items = lengths_to_sequence_ids(n_windows)
        positions = concat_ranges(words.offsets[:-1], n_windows)[:, None] + np.arange(
            window
        )
        term_ids = np.where(
            positions < words.offsets[items + 1, None],
            words.codes.take(positions, mode="clip"),
            _MISSING_WORD_ID,
        )
        distinct = np.unique(
            np.column_stack([items, term_ids]).astype(np.int32), axis=0
        )
        return cls(words.distinct, distinct[:, 0], distinct[:, 1:])


class SegmentSearcher:
    """Runs phrase queries against one index segment."""

    def __init__(
        self,
        n_words: np.ndarray,
        terms: pa.Array,
        frequencies: np.ndarray,
        postings: np.ndarray,
    ):
        self._bounds = lengths_to_offsets(n_words)
        self._terms = terms
        self._lists = lengths_to_offsets(frequencies)
        self._frequencies = np.append(frequencies, 0)
        self._keys = np.append(
            lengths_to_sequence_ids(frequencies) * _POSITION_SENTINEL + postings,
            np.iinfo(np.int64).max,
        )

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after its position, or at least ``_POSITION_SENTINEL`` if none."""
        return (
            self._keys[
                np.searchsorted(self._keys, terms * _POSITION_SENTINEL + positions)
            ]
            - terms * _POSITION_SENTINEL
        )

    def matches(self, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as ``(text, item, start, end, n_skipped)``, using word positions within the text.

        Candidate starts are the rarest term's postings minus its offset in the phrase. They are intersected with the
        other terms' offset-adjusted postings in order of increasing frequency, so long lists are probed, not scanned.
        """
        local_term_ids = (
            pc.index_in(phrases.terms, self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        frequencies = np.append(self._frequencies[local_term_ids], _POSITION_SENTINEL)[
            phrases.words
        ]
        candidate_phrases = np.flatnonzero(frequencies.min(axis=1))
        terms = local_term_ids[phrases.words[candidate_phrases]]
        frequencies = frequencies[candidate_phrases]
        lengths = (frequencies < _POSITION_SENTINEL).sum(axis=1)
        frequency_order = np.argsort(frequencies, axis=1, kind="stable")
        rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]
        n_postings = frequencies.min(axis=1)

        for batch in slice_by_weight(n_postings * (slop + 1), _CANDIDATE_BATCH_SIZE):
            rows = batch.start + lengths_to_sequence_ids(n_postings[batch])
            starts = (
                self._keys[
                    concat_ranges(self._lists[rarest_terms[batch]], n_postings[batch])
                ]
                % _POSITION_SENTINEL
                - frequency_order[rows, 0]
            )
            if slop:
                shifted_keys = rows[:, None] * _POSITION_SENTINEL + (
                    starts[:, None] - np.arange(slop + 1)
                ).clip(0)
                rows, starts = np.divmod(np.unique(shifted_keys), _POSITION_SENTINEL)
            rows = rows[starts >= 0]
            starts = starts[starts >= 0]
            for rank in range(1, terms.shape[1]):
                offsets = frequency_order[rows, rank]
                expected_pos = starts + offsets
                is_match = (rank >= lengths[rows]) | (
                    self._next(terms[rows, offsets], expected_pos)
                    <= expected_pos + slop
                )
                rows, starts = rows[is_match], starts[is_match]

            ends = starts
            for offset in range(terms.shape[1]):
                next_ends = (
                    self._next(terms[rows, offset], ends).clip(max=_POSITION_SENTINEL)
                    + 1
                )
                ends = np.where(offset < lengths[rows], next_ends, ends)
            text_indices = np.searchsorted(self._bounds, starts, "right") - 1
            n_skipped = ends - starts - lengths[rows]
            is_match = (self._next(terms[rows, 0], starts) == starts) & (
                n_skipped <= slop
            )
            is_match &= ends <= self._bounds[text_indices + 1]
            text_starts = self._bounds[text_indices]
            columns = (
                text_indices,
                phrases.items[candidate_phrases[rows]],
                starts - text_starts,
                ends - text_starts,
                n_skipped,
            )
            yield tuple(column[is_match] for column in columns)
