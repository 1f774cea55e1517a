"""NumPy helpers for ragged arrays, stored as a flat array of values plus the start offset of each sequence."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_sequence_ids(lengths) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each integer sequence, or 0 for an empty sequence."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def run_totals(weights: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the total weight of its run of equal rows."""
    offsets = run_offsets(*columns)
    return np.repeat(segment_sums(weights, offsets), np.diff(offsets))


def slice_by_weight(weights, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. A heavier item gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sort_hashes_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort signed 64-bit integers, and return the sorted values and their original indices.

    ``sort`` is several times faster than ``argsort``, so the indices are packed into the low bits. Values that
    differ only in those bits, which is rare for hashes, are reordered in a second pass.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] >= sorted_hashes[:-1]).all():
        return sorted_hashes, order
    fixup_order = np.argsort(sorted_hashes, kind="stable")
    return sorted_hashes.take(fixup_order), order.take(fixup_order)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default
) -> np.ndarray:
    """Look up ``query_keys`` in the sorted ``keys`` and return their values, or ``default`` for missing keys."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


class HashTable:
    """Lookup table mapping sorted, distinct, signed 64-bit hashes to integers.

    Hashes are uniformly distributed, so their high bits locate a key within a probe or two, without a binary search.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        min_key, max_key = (int(keys[0]), int(keys[-1])) if len(keys) else (0, 0)
        self._shift = max(1, ((max_key - min_key) // (2 * len(keys) + 1)).bit_length())
        self._first = min_key >> self._shift
        self._starts = lengths_to_offsets(
            np.bincount((keys >> self._shift) - self._first)
        ).astype(np.int32)
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._values = np.append(values, 0)

    def get(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is not in the table."""
        indices = self._starts.take(
            (query_keys >> self._shift) - self._first, mode="clip"
        ).astype(np.intp)
        probed_keys = self._keys.take(indices)
        pending = np.flatnonzero(probed_keys < query_keys)
        while len(pending):
            indices[pending] += 1
            probed_keys[pending] = self._keys.take(indices[pending])
            pending = pending.compress(probed_keys[pending] < query_keys[pending])
        return self._values.take(indices) * (probed_keys == query_keys)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))
