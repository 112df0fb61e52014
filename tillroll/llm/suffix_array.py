"""Sparse suffix arrays, longest common prefix (LCP) arrays and longest previous factors.

The longest previous factor (LPF) at a position is the longest substring starting there that also
starts at an earlier position. It is shared with one of two suffixes: the nearest predecessor or
successor in suffix order with a smaller position (Crochemore and Ilie, "Computing longest previous
factor in linear time and applications", 2008).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import Lists, chunk_by_weight, concat_ranges

_SORT_BATCH_BYTES = 8 << 20


class Factors(NamedTuple):
    """Matches where the ``length`` bytes at ``start`` also occur earlier, at ``source``."""

    start: np.ndarray
    source: np.ndarray
    length: np.ndarray


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort selected suffixes of short strings within each group; return the order and LCP array.

    Entry ``i`` of the LCP array is the common prefix length of sorted suffixes ``i - 1`` and ``i``,
    or -1 at the start of a group.
    """
    width = int(lengths.max()) + 1
    keys = np.empty((len(starts), width + 8), np.uint8)
    keys[:, :4] = groups.astype(">u4")[:, None].view(np.uint8)
    keys[:, 4:-4] = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    masks = sliding_window_view(np.repeat(np.uint8([255, 0]), width), width)
    keys[:, 4:-4] &= masks[width - lengths]
    # Trailing zero bytes look like padding, so break ties by length to sort shorter strings first.
    keys[:, -4:] = lengths.astype(">u4")[:, None].view(np.uint8)
    order = np.argsort(keys.view(f"V{width + 8}").ravel(), kind="stable")

    keys = keys[order, 4:-4]
    lengths = lengths[order]
    groups = groups[order]
    mismatches = keys[1:] != keys[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, np.concatenate([[-1], np.where(groups[1:] == groups[:-1], lcp, -1)])


def find_previous_factors(
    suffixes: np.ndarray, lcp: np.ndarray, min_length: int
) -> Factors:
    """Find matches of at least ``min_length`` with the previous and next smaller positions.

    The longer of a position's two matches is its LPF.
    """
    previous_matches = _find_previous_smaller_matches(suffixes, lcp, min_length)
    next_matches = _find_previous_smaller_matches(
        suffixes[::-1], np.roll(lcp[::-1], 1), min_length
    )
    return Factors(*map(np.concatenate, zip(previous_matches, next_matches)))


def _find_previous_smaller_matches(
    suffixes: np.ndarray, lcp: np.ndarray, min_length: int
) -> Factors:
    """Find previous smaller positions by vectorised pointer jumping, tracking the minimum LCP."""
    previous = np.arange(len(suffixes)) - 1
    min_lcp = lcp.copy()
    active = np.arange(len(suffixes))
    while len(active):
        active = active[
            (min_lcp[active] >= min_length)
            & (suffixes[previous[active]] > suffixes[active])
        ]
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
    has_match = min_lcp >= min_length
    return Factors(
        suffixes[has_match], suffixes[previous[has_match]], min_lcp[has_match]
    )


def find_anchored_factors(
    pieces: Lists, anchors: np.ndarray, groups: np.ndarray, min_length: int
) -> Iterator[Factors]:
    """Yield previous factors covering every match of ``min_length`` in which two anchors align.

    Each piece is a byte string whose anchor is a position in ``pieces.values``. Pieces only match
    within their group. A match extends left until its two pieces differ, so the only suffixes that
    need sorting start at the few distances from the anchors where the pieces diverge when read
    backwards.
    """
    data = pieces.values
    starts = pieces.offsets[:-1]
    ends = pieces.offsets[1:]
    order, reverse_lcp = sort_suffixes(
        data[::-1], len(data) - anchors, anchors - starts, groups
    )
    max_distance = _longest_match_lengths(order, reverse_lcp)
    min_distance = min_length - _longest_match_lengths(
        *sort_suffixes(data, anchors, ends - anchors, groups)
    )

    # Bucket by (group, distance). Suffixes only need to be compared within a bucket.
    stride = max(int(pieces.sizes.max()), min_length) + 2
    buckets = np.unique((groups[order] * stride + reverse_lcp)[reverse_lcp >= 0])
    bucket_start = np.searchsorted(
        buckets, groups * stride + np.maximum(min_distance, 0)
    )
    bucket_end = np.maximum(
        np.searchsorted(buckets, groups * stride + max_distance, "right"), bucket_start
    )
    start_counts, end_counts = (
        np.bincount(bound, minlength=len(buckets) + 1)
        for bound in (bucket_start, bucket_end)
    )
    for chunk in chunk_by_weight(
        np.cumsum(start_counts - end_counts), _SORT_BATCH_BYTES // stride
    ):
        low = np.clip(bucket_start, chunk.start, chunk.stop)
        high = np.clip(bucket_end, chunk.start, chunk.stop)
        piece_idx = np.repeat(np.arange(len(low)), high - low)
        bucket_idx = concat_ranges(low, high - low)
        if len(piece_idx):
            suffixes = anchors[piece_idx] - buckets[bucket_idx] % stride
            order, lcp = sort_suffixes(
                data, suffixes, ends[piece_idx] - suffixes, bucket_idx
            )
            yield find_previous_factors(suffixes[order], lcp, min_length)


def _longest_match_lengths(order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each string's maximum LCP with another in its group, or -1 if there is no other."""
    max_lcp = np.empty_like(lcp)
    max_lcp[order] = np.maximum(lcp, np.roll(lcp, -1))
    return max_lcp
