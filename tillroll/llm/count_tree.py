"""An R-tree over count vectors that generates candidates for set similarity search.

Follows Zhang et al., "An efficient framework for exact set similarity search using tree structure
indexes" (ICDE 2017). Tokens are hashed into groups, and each set is represented by its vector of
per-group token counts. The overlap of two sets is at most the sum of their vectors' element-wise
minima. A bounding box's upper corner gives such a bound for every point inside it, so one check can
prune a whole subtree.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tillroll.llm.arrays import Lists

_FANOUT = 8
_COORDINATES_PER_BATCH = 1 << 19


def build_count_vectors(sets: Lists, n_groups: int) -> np.ndarray:
    """Return one row per set with the number of its hashes in each group."""
    flat_indices = sets.owners * n_groups + (sets.values % n_groups).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(sets.sizes) * n_groups)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, n_groups)


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether each pair meets the Jaccard threshold, given its overlap and summed sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class CountTree:
    """A packed R-tree. Each node stores its bounding box's upper corner and minimum set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self._order = _compute_packing_order(points, sizes, np.arange(len(points)))
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[-1][1]) > _FANOUT:
            corners, min_sizes = self._levels[-1]
            starts = np.arange(0, len(min_sizes), _FANOUT)
            self._levels.append(
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                )
            )

    def pairs_within(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs among the indexed points, each pair once."""
        points, sizes = self._levels[0]
        for query, leaf in self._search(
            points, sizes, np.arange(len(sizes)) + 1, threshold
        ):
            yield self._order[query], self._order[leaf]

    def pairs_with(
        self, points: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs between the query points and the indexed points."""
        for query, leaf in self._search(points, sizes, np.zeros_like(sizes), threshold):
            yield query, self._order[leaf]

    def _search(
        self,
        points: np.ndarray,
        sizes: np.ndarray,
        first_leaf: np.ndarray,
        threshold: Fraction,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the tree with batched queries, skipping leaves before each ``first_leaf``."""
        step = max(1, _COORDINATES_PER_BATCH // (_FANOUT * points.shape[1]))

        def descend(level: int, queries: np.ndarray, parents: np.ndarray):
            corners, min_sizes = self._levels[level]
            for start in range(0, len(queries), step):
                query = np.repeat(queries[start : start + step], _FANOUT)
                node = (
                    parents[start : start + step, None] * _FANOUT + np.arange(_FANOUT)
                ).ravel()
                valid = (node < len(min_sizes)) & (
                    (node + 1) * _FANOUT**level > first_leaf[query]
                )
                query, node = query[valid], node[valid]
                max_overlap = np.minimum(points[query], corners[node]).sum(
                    axis=1, dtype=np.uint32
                )
                min_size_sum = sizes[query] + min_sizes[node]
                is_candidate = meets_jaccard_threshold(
                    max_overlap.astype(np.int64), min_size_sum, threshold
                )
                if level:
                    yield from descend(
                        level - 1, query[is_candidate], node[is_candidate]
                    )
                elif is_candidate.any():
                    yield query[is_candidate], node[is_candidate]

        return descend(
            len(self._levels) - 1, np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
        )


def _compute_packing_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Order indices by recursively splitting on the widest coordinate or on set size."""
    if len(indices) <= _FANOUT:
        return indices
    subset = points[indices]
    widest = subset[:, np.ptp(subset, axis=0).argmax()]
    sort_key = sizes[indices] if np.ptp(sizes[indices]) > np.ptp(widest) else widest
    indices = indices[np.argsort(sort_key, kind="stable")]
    halves = np.split(indices, [1 << ((len(indices) - 1).bit_length() - 1)])
    return np.concatenate(
        [_compute_packing_order(points, sizes, half) for half in halves]
    )
