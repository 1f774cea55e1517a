"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

Strings are arrays of symbol ids. Each ends in a unique sentinel that sorts before all regular symbols.
The merge follows Holt and McMillan (2014), with the longest common prefix (LCP) method of Egidi and Manzini (2017).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.arrays import lengths_to_sequence_ids, run_start_mask


class BurrowsWheelerTransform(NamedTuple):
    """A BWT and its suffix array: the preceding symbol and start position of each suffix, in sorted order."""

    symbols: np.ndarray
    suffixes: np.ndarray


def _stable_sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted values and their original indices."""
    packed = values << 32 | np.arange(len(values))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def transform(text: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of the shard of ``text`` whose strings start at ``offsets[:-1]``, using prefix doubling.

    Each string's first suffix is preceded by that string's own sentinel, so shards are independent.
    """
    shard = text[offsets[0] : offsets[-1]]
    local_offsets = offsets - offsets[0]
    keys = shard
    ranks = np.empty_like(shard)
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        if is_run_start.all():
            break
        ranks[order] = np.cumsum(is_run_start)
        keys = ranks << 32 | np.roll(ranks, -prefix_length)
        prefix_length = 2 * prefix_length
    prev_symbols = np.roll(shard, 1)
    prev_symbols[local_offsets[:-1]] = shard[local_offsets[1:] - 1]
    return BurrowsWheelerTransform(prev_symbols[order], order + offsets[0])


def _interleave_to_indices(interleave: np.ndarray) -> np.ndarray:
    """Map each merged row to its index in the concatenated shards, preserving order within each shard."""
    indices = np.empty(len(interleave), np.int64)
    indices[np.argsort(interleave, kind="stable")] = np.arange(len(interleave))
    return indices


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Merge per-shard BWTs and return the combined BWT and its LCP array.

    The interleave records the source shard of each merged row. Each pass reads the shards' symbols in that order
    and stably sorts the rows by symbol, extending the sorted prefix of every suffix by one symbol. Rows first
    separated in pass ``h`` have an LCP of exactly ``h``. Suffixes are never compared directly.
    The order and LCP values are exact up to ``depth`` symbols, which is enough to find repeats of that length.
    """
    symbols, suffixes = map(np.concatenate, zip(*shards))
    interleave = lengths_to_sequence_ids(
        [len(shard.symbols) for shard in shards]
    ).astype(np.min_scalar_type(len(shards)))
    lcp, block_ids = np.zeros((2, len(symbols)), np.int32)
    for _ in range(depth):
        first_symbols, source_indices = _stable_sort_with_indices(
            symbols[_interleave_to_indices(interleave)]
        )
        interleave = interleave[source_indices]
        is_block_start = run_start_mask(first_symbols, block_ids[source_indices])
        if is_block_start.all():
            break
        block_ids = np.cumsum(is_block_start, dtype=np.int32)
        lcp += ~is_block_start
    indices = _interleave_to_indices(interleave)
    return BurrowsWheelerTransform(symbols[indices], suffixes[indices]), lcp
