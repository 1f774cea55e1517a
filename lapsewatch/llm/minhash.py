"""Executor-side near-duplicate detection: shingling, MinHash signatures, tensored LSH candidates and verification.

A signature holds two collections of m *half-bands*, each made of four one-byte minhashes. Every pair of a left and a
right half-band is the key of one table. That gives m * m tables with keys of eight minhashes at the cost of 8 * m
minhashes, where standard banding would compute 8 * m * m (Christiani 2019).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from lapsewatch.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_sequence_ids,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    run_offsets,
    segment_sums,
)
from lapsewatch.llm.batches import python_values
from lapsewatch.llm.words import WHITE_SPACE, split_words

HALF_BYTES = 4
ANY_HALF = -1
_SHINGLE_BATCH_SIZE = 1 << 17
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if the Jaccard similarity of their word shingle sets is at least ``threshold``.

    ``miss_chance`` bounds the false negative probability for a pair exactly at the threshold and determines the number
    of half-bands. That probability falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold < 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "a shingle needs a word, and threshold and miss_chance must lie between 0 and 1"
            )

    @cached_property
    def n_halves(self) -> int:
        """The number of half-bands per side. A pair shares a table key if it matches at least one on each side."""
        return math.ceil(
            math.log(0.45 * self.miss_chance)
            / math.log1p(-(self.threshold**HALF_BYTES))
        )

    @cached_property
    def n_hashes(self) -> int:
        """The signature length in bytes, one per minhash."""
        return 2 * self.n_halves * HALF_BYTES

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching minhashes for a candidate. Uses the last 10% of the ``miss_chance`` budget."""
        n = self.n_hashes
        log_hit = math.log(self.threshold)
        log_miss = math.log1p(-self.threshold)
        pmf = (
            math.exp(math.log(math.comb(n, k)) + k * log_hit + (n - k) * log_miss)
            for k in range(n + 1)
        )
        return next(
            k for k, cdf in enumerate(accumulate(pmf)) if cdf > 0.1 * self.miss_chance
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        return intersection * self._ratio.denominator >= union * self._ratio.numerator


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and their offsets. A short text is one shingle."""
    words = split_words(texts, WHITE_SPACE)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, python_values(words.distinct)), np.uint64
    )
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], shingle_words - 1), 0
    )
    window_hashes = padded
    for shift in range(1, shingle_words):
        window_hashes = splitmix64(window_hashes[:-1]) + padded[shift:]
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = window_hashes[
        concat_ranges(lengths_to_offsets(n_words + shingle_words - 1)[:-1], n_shingles)
    ].view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles, lengths_to_sequence_ids(n_shingles))
    return shingles[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def signatures(shingles: np.ndarray, offsets: np.ndarray, n_hashes: int) -> np.ndarray:
    """Compute each shingle set's signature, keeping one byte per minhash. An empty set gets all zeros."""
    multipliers = splitmix64(np.arange(1, n_hashes + 1)).astype(np.uint32) | 1
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    minhashes = np.zeros((n_hashes, len(offsets) - 1), np.uint32)
    for batch_slice in slice_by_weight(
        np.diff(offsets)[non_empty_rows], _SHINGLE_BATCH_SIZE
    ):
        rows = non_empty_rows[batch_slice]
        starts = offsets[rows] - offsets[rows[0]]
        values = (
            splitmix64(shingles[offsets[rows[0]] : offsets[rows[-1] + 1]]).astype(
                np.uint32
            )
            | 1
        )
        permuted = np.empty_like(values)
        minhashes[:, rows] = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
    return np.ascontiguousarray(splitmix64(minhashes).astype(np.uint8).T)


def _iter_same_key_pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of row indices that share a key, in bounded batches, grouped by their first row."""
    sort_indices = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[sort_indices])
    positions = np.arange(len(keys))
    n_following = np.repeat(offsets[1:], np.diff(offsets)) - positions - 1
    for span in slice_by_weight(n_following, _PAIR_BATCH_SIZE):
        yield np.repeat(sort_indices[span], n_following[span]), sort_indices[
            concat_ranges(positions[span] + 1, n_following[span])
        ]


@dataclass
class Tiles:
    """Document rows sorted by tile. Only documents in the same tile are compared.

    A pair is compared only in the tile of its first matching left half-band, given by ``half_nos``, unless that is
    ``ANY_HALF``. Documents with the same value in ``components`` are already connected and are not compared.
    """

    similarity: SimilarityConfig
    tiles: np.ndarray
    half_nos: np.ndarray
    components: np.ndarray
    sizes: np.ndarray
    signatures: np.ndarray

    def _candidates(
        self, is_resolved: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct pairs that share a table key and may meet the threshold, unless both rows are resolved."""
        left, right = map(
            np.ascontiguousarray, np.hsplit(self.signatures.view(np.uint32), 2)
        )
        tile_indices = np.cumsum(run_start_mask(self.tiles))
        for right_index in range(right.shape[1]):
            for rows_a, rows_b in _iter_same_key_pairs(
                tile_indices << 32 | right[:, right_index]
            ):
                mask = (self.components[rows_a] != self.components[rows_b]) & ~(
                    is_resolved[rows_a] & is_resolved[rows_b]
                )
                rows_a, rows_b = rows_a[mask], rows_b[mask]
                mask = (right[rows_a] == right[rows_b]).argmax(axis=1) == right_index
                rows_a, rows_b = rows_a[mask], rows_b[mask]
                matches = left[rows_a] == left[rows_b]
                half_indices = self.half_nos[rows_a]
                sizes = self.sizes[[rows_a, rows_b]]
                mask = matches.any(axis=1) & (
                    (matches.argmax(axis=1) == half_indices)
                    | (half_indices == ANY_HALF)
                )
                mask &= self.similarity.reached(sizes.min(axis=0), sizes.max(axis=0))
                rows_a, rows_b = rows_a[mask], rows_b[mask]
                mask = (self.signatures[rows_a] == self.signatures[rows_b]).sum(
                    axis=1
                ) >= self.similarity.min_agreement
                yield rows_a[mask], rows_b[mask]

    def rows_with_candidates(self) -> np.ndarray:
        """Return a mask of the rows in any candidate pair, whose texts are needed for verification."""
        has_candidate = np.zeros(len(self.tiles), bool)
        for rows_a, rows_b in self._candidates(has_candidate):
            has_candidate[rows_a] = has_candidate[rows_b] = True
        return has_candidate

    def connect(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        """Verify candidates on their full shingle sets and merge matching components under their minimum id."""
        for rows_a, rows_b in self._candidates(np.zeros(len(self.tiles), bool)):
            bounds = run_offsets(rows_a)
            for row, candidates in zip(
                rows_a[bounds[:-1]], np.split(rows_b, bounds[1:-1])
            ):
                candidates = candidates[
                    self.components[candidates] != self.components[row]
                ]
                if not len(candidates):
                    continue
                row_set = shingles[offsets[row] : offsets[row + 1]]
                sizes = self.sizes[candidates]
                candidate_sets = shingles[concat_ranges(offsets[candidates], sizes)]
                n_shared = segment_sums(
                    row_set.take(np.searchsorted(row_set, candidate_sets), mode="clip")
                    == candidate_sets,
                    lengths_to_offsets(sizes),
                )
                matches = candidates[
                    self.similarity.reached(n_shared, len(row_set) + sizes - n_shared)
                ]
                if len(matches):
                    component_ids = self.components[np.append(matches, row)]
                    self.components[np.isin(self.components, component_ids)] = (
                        component_ids.min()
                    )
