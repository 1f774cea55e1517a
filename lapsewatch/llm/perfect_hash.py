"""Minimal perfect hashing using hash-and-displace: each of n keys maps to a unique slot from 0 to n - 1.

Keys are 128-bit digests, passed as rows of two 64-bit words. They are hashed into n buckets, each of which stores a
32-bit pilot. A key's slot is a hash of its digest and its bucket's pilot. Buckets are placed largest first, using the
first pilot that maps all their keys to free slots. A single-key bucket encodes its slot directly as a negative pilot.
"""

from itertools import count

import numpy as np

from lapsewatch.llm.arrays import splitmix64


def compute_bucket_ids(digests: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each digest's bucket id, which is its index into the pilot table."""
    return (
        splitmix64(digests[:, 0] ^ splitmix64(digests[:, 1])) % np.uint64(n_keys)
    ).astype(np.int64)


def compute_slots(digests: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each digest's slot, given its bucket's pilot. Digests outside the key set get an arbitrary slot."""
    hashed = splitmix64(
        digests[:, 1] ^ splitmix64(digests[:, 0] + splitmix64(pilots))
    ) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(digests: np.ndarray) -> np.ndarray:
    """Build the pilot table for distinct digests. The search is vectorised across buckets of the same size."""
    n_keys = len(digests)
    bucket_ids = compute_bucket_ids(digests, n_keys)
    bucket_sizes = np.bincount(bucket_ids)[bucket_ids]
    pilots = np.zeros(n_keys, np.int32)
    occupied = np.zeros(n_keys, bool)
    for size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        candidate_pilots = count()
        while len(pending):
            pilot = next(candidate_pilots)
            slots = compute_slots(
                digests[pending], np.full(len(pending), pilot), n_keys
            )
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collided = np.isin(
                bucket_ids[pending],
                bucket_ids[pending[occupied[slots] | (slot_counts[inverse] > 1)]],
            )
            occupied[slots[~collided]] = True
            pilots[bucket_ids[pending[~collided]]] = pilot
            pending = pending[collided]
    pilots[bucket_ids[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
    return pilots
