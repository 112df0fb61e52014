"""Set similarity join within a tile: prune candidates with an R-tree, then verify and aggregate.

In a tile of near-duplicates almost every pair is linked, so pairs are processed in batches and
only each set's link count and a spanning forest are retained.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import Lists, run_start_mask
from tillroll.llm.count_tree import (
    CountTree,
    build_count_vectors,
    meets_jaccard_threshold,
)
from tillroll.llm.tasks import Columns, rebatch_by_key

FOREST_SCHEMA = "node bigint, shape binary, n_links bigint, other bigint"


def link_tiles(
    least: Fraction, token_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield a row per tile and linked set with its link count and its component's smallest node.

    Input must be sorted by ``tile`` and ``slice``. Each set is compared with the slice given by
    ``facing``, and each link is weighted by the other set's ``copies``.
    """
    for batch in rebatch_by_key(batches, "tile"):
        nodes, copies, sizes, cell, source_slice, target_slice = (
            batch[name].to_numpy()
            for name in ("node", "copies", "size", "cell", "slice", "facing")
        )
        sets = Lists.of_bytes(batch["shingles"], np.uint64)
        cells = Lists.of_lists(batch["cells"])
        earlier_cells = cells.where(cells.values < cell[cells.owners])
        n_links = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        tile_starts = np.flatnonzero(
            run_start_mask(batch["tile"].to_numpy(zero_copy_only=False))
        )
        for tile in map(slice, tile_starts, [*tile_starts[1:], len(batch)]):
            n_probes = np.count_nonzero(source_slice[tile] < target_slice[tile])
            if source_slice[tile.start] != target_slice[tile.start] and n_probes in (
                0,
                len(sizes[tile]),
            ):
                continue
            forest = np.arange(len(sizes[tile]))
            tile_inputs = sets.part(tile), sizes[tile], earlier_cells.part(tile)
            for left, right in _find_similar_pairs(
                *tile_inputs, n_probes, least, token_groups
            ):
                np.add.at(n_links[tile], left, copies[tile][right])
                np.add.at(n_links[tile], right, copies[tile][left])
                forest = _merge_components(forest, left, right)
            roots[tile] = forest + tile.start
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, roots, nodes)
        linked_idx = np.flatnonzero(n_links)
        yield {
            **{name: batch[name].take(linked_idx) for name in ("node", "shape")},
            "n_links": n_links[linked_idx],
            "other": min_nodes[roots[linked_idx]],
        }


def _find_similar_pairs(
    sets: Lists,
    sizes: np.ndarray,
    earlier_cells: Lists,
    n_probes: int,
    least: Fraction,
    token_groups: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's similar pairs, excluding those already compared in an earlier cell.

    The first ``n_probes`` sets are joined with the rest. If it is 0, the tile is self-joined.
    """
    vectors = build_count_vectors(sets, min(token_groups, int(sizes.max())))
    tree = CountTree(vectors[n_probes:], sizes[n_probes:])
    if n_probes:
        candidates = tree.pairs_with(vectors[:n_probes], sizes[:n_probes], least)
    else:
        candidates = tree.pairs_within(least)
    count_common_cells = _make_overlap_counter(earlier_cells)
    count_common_shingles = _make_overlap_counter(sets)
    for left, right in candidates:
        is_new = count_common_cells(left, right + n_probes) == 0
        left = left[is_new]
        right = right[is_new] + n_probes
        is_similar = meets_jaccard_threshold(
            count_common_shingles(left, right), sizes[left] + sizes[right], least
        )
        yield left[is_similar], right[is_similar]


def _make_overlap_counter(
    sets: Lists,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes exact intersection sizes for pairs of these sets.

    Heavily overlapping sets, which produce many pairs to verify, are more compact as bitsets.
    """
    distinct_values, codes = np.unique(sets.values, return_inverse=True)
    n_sets = len(sets.sizes)
    width = -(-len(distinct_values) // 64)
    if n_sets * width > max(len(codes), 8 * n_sets):
        lists = list(sets.each())
        return lambda left, right: np.array(
            [
                len(np.intersect1d(lists[a], lists[b], True))
                for a, b in zip(left, right)
            ],
            np.int64,
        )
    bitsets = np.zeros((n_sets, width), np.uint64)
    masks = (1 << (codes & 63)).view(np.uint64)
    np.add.at(bitsets.ravel(), sets.owners * width + (codes >> 6), masks)
    return lambda left, right: np.bitwise_count(bitsets[left] & bitsets[right]).sum(
        1, np.int64
    )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair with union-find and return every node's root."""
    while ((left := roots[left]) != (right := roots[right])).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
