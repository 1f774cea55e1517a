"""K-d trees over numeric and one-hot axes, shared by nearest-neighbour search tasks.

A point has ``n_numeric`` numeric values followed by one slot (one-hot index) per categorical input,
negative if missing. Two different slots add 2 to the squared distance, or 1 if one of them is missing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Squared distances are compared to this many decimal places, so that equal distances tie and are ordered by id.
PLACES = 9
SLACK = 2 * 10.0**-PLACES


@dataclass
class Region:
    """A k-d tree node and its bounding box. Leaves have a ``number``; splits send values <= ``cut`` on ``axis`` left."""

    low: np.ndarray
    high: np.ndarray
    number: int = -1
    axis: int = -1
    cut: float = 0.0
    children: tuple = ()


def _assign_to_leaves(
    start: Region, points: np.ndarray, members: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    stack = [(start, members)]
    while stack:
        region, members = stack.pop()
        if len(members) and region.children:
            left_mask = points[members, region.axis] <= region.cut
            stack += zip(region.children, (members[left_mask], members[~left_mask]))
        elif len(members):
            yield region.number, members


class RegionTree:
    """A k-d tree whose leaves each hold about ``leaf_size`` points, and at least ``min_size``.

    With ``from_sample``, the regions cover the whole space. Otherwise each is the bounding box of its points.
    """

    def __init__(
        self,
        points: np.ndarray,
        n_numeric: int,
        leaf_size: int,
        min_size: int,
        from_sample: bool,
    ):
        self.n_numeric = n_numeric
        self.n_leaves = 0
        self.root = Region(
            np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf)
        )
        stack = [(self.root, points)]
        while stack:
            region, subset = stack.pop()
            if not from_sample:
                region.low = subset.min(axis=0)
                region.high = subset.max(axis=0)
            split = (
                self._choose_split(subset, min_size)
                if len(subset) > leaf_size
                else None
            )
            if split is None:
                region.number = self.n_leaves
                self.n_leaves = self.n_leaves + 1
                continue
            region.axis, region.cut = axis, threshold = split
            left, right = region.children = tuple(
                Region(region.low.copy(), region.high.copy()) for _ in "lr"
            )
            left.high[axis] = threshold
            right.low[axis] = threshold if axis < n_numeric else threshold + 1
            stack += [
                (left, subset[subset[:, axis] <= threshold]),
                (right, subset[subset[:, axis] > threshold]),
            ]

    def _choose_split(
        self, points: np.ndarray, min_size: int
    ) -> tuple[int, float] | None:
        """Return a split axis and threshold, or ``None`` if no split leaves ``min_size`` points on each side.

        Categorical mismatches add the most distance, so those axes are tried first, by ascending
        cardinality. Numeric axes follow, by descending variance.
        """
        categorical_axes = range(self.n_numeric, points.shape[1])
        by_cardinality = sorted(
            categorical_axes, key=lambda axis: len(np.unique(points[:, axis]))
        )
        by_variance = np.argsort(
            -points[:, : self.n_numeric].var(axis=0), kind="stable"
        )
        for axis in (*by_cardinality, *by_variance):
            values, counts = np.unique(points[:, axis], return_counts=True)
            n_left = counts.cumsum()
            smaller_side = np.minimum(n_left, len(points) - n_left)
            if smaller_side.max() >= min_size:
                return int(axis), float(values[smaller_side.argmax()])
        return None

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf's number and the indices of the points it contains."""
        return _assign_to_leaves(self.root, points, np.arange(len(points)))

    def next_doors(
        self, points: np.ndarray, n_probes: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf number, point indices) for the leaves across each point's ``n_probes`` nearest split planes."""
        best_margins = np.full((len(points), n_probes), np.inf)
        sibling_indices = np.full(best_margins.shape, -1)
        siblings = []
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            region, members = stack.pop()
            if not (len(members) and region.children):
                continue
            offsets = points[members, region.axis] - region.cut
            for side, mask in enumerate((offsets <= 0, offsets > 0)):
                margins = (
                    np.abs(offsets[mask])
                    if region.axis < self.n_numeric
                    else np.ones(mask.sum())
                )
                rows = members[mask]
                farthest = best_margins[rows].argmax(axis=1)
                is_closer = margins <= best_margins[rows, farthest]
                best_margins[rows[is_closer], farthest[is_closer]] = margins[is_closer]
                sibling_indices[rows[is_closer], farthest[is_closer]] = len(siblings)
                siblings.append(region.children[1 - side])
                stack.append((region.children[side], rows))
        order = np.argsort(sibling_indices, axis=None, kind="stable")
        bounds = np.searchsorted(
            sibling_indices.ravel()[order], np.arange(len(siblings) + 1)
        )
        for sibling, (start, end) in zip(siblings, pairwise(bounds)):
            yield from _assign_to_leaves(sibling, points, order[start:end] // n_probes)

    def within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf's number and the indices of the points whose search radius reaches it.

        ``sq_radii`` holds each point's squared search radius, which the caller may reduce between leaves.
        """
        n_numeric = self.n_numeric
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            region, members = stack.pop()
            subset = points[members]
            deltas = np.maximum(
                np.maximum(region.low - subset, subset - region.high), 0.0
            )
            indicators = (subset[:, n_numeric:] >= 0).astype(float) + (
                region.low[n_numeric:] >= 0
            )
            min_sq_dists = np.square(deltas[:, :n_numeric]).sum(axis=1) + (
                indicators * (deltas[:, n_numeric:] > 0)
            ).sum(axis=1)
            members = members[min_sq_dists <= sq_radii[members] + SLACK]
            if len(members) and region.children:
                stack += [(child, members) for child in region.children]
            elif len(members):
                yield region.number, members


def squared_distances(
    queries: np.ndarray, points: np.ndarray, n_numeric: int
) -> np.ndarray:
    """Return the squared Euclidean distance matrix, with a row per query and a column per point."""
    numeric_sq_dists = np.zeros((len(queries), len(points)))
    for axis in range(n_numeric):
        numeric_sq_dists += np.square(queries[:, axis, None] - points[:, axis])
    hamming_dists = np.zeros(numeric_sq_dists.shape, dtype=np.int16)
    for axis in range(n_numeric, points.shape[1]):
        query_slots = queries[:, axis, None]
        point_slots = points[:, axis]
        hamming_dists += (query_slots != point_slots) * (
            (query_slots >= 0).astype(np.int8) + (point_slots >= 0)
        )
    return numeric_sq_dists + hamming_dists


class CellIndex:
    """A nearest-neighbour index over one cell's points, with leaves small enough for brute-force search."""

    LEAF_SIZE = 128

    def __init__(self, ids: np.ndarray, points: np.ndarray, n_numeric: int):
        self.ids = ids
        self.points = points
        self.n_numeric = n_numeric
        self.regions = RegionTree(
            points, n_numeric, self.LEAF_SIZE, self.LEAF_SIZE // 8, from_sample=False
        )
        self.members = dict(self.regions.homes(points))

    def nearest(
        self, queries: np.ndarray, sq_radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Find up to ``k`` nearest neighbours within each query's squared search radius.

        Returns arrays of query indices, point ids and squared distances.
        """
        sq_radii = sq_radii.copy()
        top_k = np.full((len(queries), k), np.inf)
        query_leaves = np.zeros(len(queries))
        candidates = []

        def search_leaf(leaf: int, batch: np.ndarray) -> None:
            members = self.members[leaf]
            sq_dists = squared_distances(
                queries[batch], self.points[members], self.n_numeric
            )
            top_k[batch] = np.partition(
                np.hstack([top_k[batch], sq_dists]), k - 1, axis=1
            )[:, :k]
            sq_radii[batch] = np.minimum(sq_radii[batch], top_k[batch, k - 1])
            row, column = np.nonzero(sq_dists <= sq_radii[batch, None] + SLACK)
            candidates.append(
                (batch[row], self.ids[members[column]], sq_dists[row, column])
            )

        for leaf, batch in self.regions.homes(queries):
            query_leaves[batch] = leaf
            search_leaf(leaf, batch)
        for leaf, batch in self.regions.within(queries, sq_radii):
            search_leaf(leaf, batch[query_leaves[batch] != leaf])

        query_indices, ids, sq_dists = map(np.concatenate, zip(*candidates))
        order = np.lexsort((ids, sq_dists.round(PLACES), query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        selected = order[ranks < k]
        return query_indices[selected], ids[selected], sq_dists[selected]
