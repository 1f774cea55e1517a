"""Multiprobe locality-sensitive hashing with p-stable projections (Datar et al. 2004; Lv et al. 2007).

Each hash in a table quantizes a Gaussian projection of the unit vector into fixed-width slots. A near neighbour that
misses the query's bucket most likely lies in an adjacent slot, on the side where the query is close to the boundary.
A query therefore also probes these perturbed buckets, ordered by the sum of squared distances to the boundaries crossed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lapsewatch.llm.arrays import concat_ranges

_QUERY_BATCH_SIZE = 32


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((vectors * vectors).sum(axis=1))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow or underflow when squaring. Preserves cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``n_tables`` tables of ``n_hashes`` projections each. A query probes ``n_probes`` buckets in total."""

    dimension: int
    width: float
    n_tables: int = 32
    n_hashes: int = 12
    n_probes: int = 1024
    seed: int = 0

    @cached_property
    def _drawn(self) -> tuple[np.ndarray, ...]:
        rng = np.random.default_rng(self.seed)
        shape = (self.n_tables, self.n_hashes)
        directions = rng.standard_normal(
            (self.dimension, self.n_tables * self.n_hashes)
        )
        return (
            directions,
            rng.random(shape),
            rng.integers(1 << 40, size=(self.n_tables, self.n_hashes + 1)),
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket key in each table and each projection's fractional position within its slot.

        A key is a random linear combination of the slots, so computing a perturbed bucket's key takes one addition.
        """
        directions, shifts, coefficients = self._drawn
        projections = (vectors / row_norms(vectors)[:, None] @ directions).reshape(
            -1, *shifts.shape
        )
        slots, fractions = np.divmod(projections / self.width + shifts, 1)
        return (slots.astype(np.int64) * coefficients[:, 1:]).sum(
            axis=2
        ) + coefficients[:, 0], fractions

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in every table."""
        return self._locate(vectors)[0].astype(np.int32)

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's probe sequence, starting with the buckets most likely to contain a neighbour."""
        starts = range(0, len(vectors), _QUERY_BATCH_SIZE)
        return np.vstack(
            [
                self._probes(vectors[start : start + _QUERY_BATCH_SIZE])
                for start in starts
            ]
        )

    def _probes(self, vectors: np.ndarray) -> np.ndarray:
        """Find probes by beam search. Costs are additive, so only each table's cheapest perturbations are extended."""
        keys, fractions = self._locate(vectors)
        keys, costs = keys[:, :, None], np.zeros((*keys.shape, 1), np.float32)
        beam_width = -(-2 * self.n_probes // self.n_tables)
        for delta, fraction in zip(
            self._drawn[2].T[1:, :, None],
            fractions.astype(np.float32).transpose(2, 0, 1)[..., None],
        ):
            keys = np.concatenate([keys, keys - delta, keys + delta], axis=2)
            costs = np.concatenate(
                [costs, costs + fraction**2, costs + (1 - fraction) ** 2], axis=2
            )
            if costs.shape[2] > beam_width:
                best = np.argpartition(costs, beam_width, axis=2)[:, :, :beam_width]
                keys = np.take_along_axis(keys, best, 2)
                costs = np.take_along_axis(costs, best, 2)
        best = np.argsort(costs.reshape(len(vectors), -1), axis=1)[:, : self.n_probes]
        return np.take_along_axis(keys.reshape(len(vectors), -1), best, 1).astype(
            np.int32
        )


def iter_candidates(keys: np.ndarray, probes: np.ndarray) -> Iterator[np.ndarray]:
    """For each row of ``probes``, yield the distinct row indices of ``keys`` in a probed bucket of any table."""
    sort_indices = np.argsort(keys, axis=None)
    buckets = keys.ravel()[sort_indices]
    row_indices = sort_indices // keys.shape[1]
    for probe_keys in np.sort(probes, axis=1):
        starts = np.searchsorted(buckets, probe_keys)
        is_candidate = np.zeros(len(keys), bool)
        is_candidate[
            row_indices[
                concat_ranges(
                    starts, np.searchsorted(buckets, probe_keys, "right") - starts
                )
            ]
        ] = True
        yield np.flatnonzero(is_candidate)
