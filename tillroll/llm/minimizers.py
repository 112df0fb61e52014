"""Split texts into overlapping pieces by minimizer, so identical windows share an anchor.

A window's anchor is its minimizer: the half-length substring with the lowest hash, taking the
leftmost on ties (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004). It depends only on the window's bytes. A piece covers the consecutive windows
that share one anchor.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import Lists, run_start_mask, splitmix64

MAX_WINDOW = 1 << 16
_STRETCH = 1 << 16
_POSITION_BITS = 17
_HASH_BASE = 0x9E3779B97F4A7C15


class Pieces(NamedTuple):
    """Byte ranges of concatenated texts. Every window of a text lies in exactly one range."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    fingerprint: np.ndarray


def split_into_pieces(texts: Lists, window_size: int) -> Pieces:
    """Split texts into pieces, ordered by position. No piece crosses a text boundary."""
    chunk_starts = range(0, max(len(texts.values) - window_size, 0) + 1, _STRETCH)
    chunk_anchors = [
        _find_anchors(texts.values, start, window_size) for start in chunk_starts
    ]
    window_start, anchor, fingerprint = map(np.concatenate, zip(*chunk_anchors))
    is_new = run_start_mask(anchor)
    window_start = window_start[is_new]
    anchor = anchor[is_new]
    fingerprint = fingerprint[is_new]

    text_idx = np.searchsorted(texts.offsets, anchor, "right") - 1
    start = np.maximum(window_start, texts.offsets[text_idx])
    end = np.append(window_start + window_size - 1, len(texts.values))[1:]
    end = np.minimum(end, texts.offsets[text_idx + 1])
    fits_window = end - start >= window_size
    return Pieces(
        start[fits_window],
        end[fits_window],
        anchor[fits_window],
        splitmix64(fingerprint[fits_window]),
    )


def _find_anchors(
    data: np.ndarray, start: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the window start, anchor position and anchor hash at each anchor change in a chunk."""
    data = data[start : start + _STRETCH + window_size - 1]
    anchor_size = (window_size + 1) // 2
    if len(data) < window_size:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    powers, inverses, positions = _get_rolling_hash_tables()
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = prefix_sums[anchor_size:] - prefix_sums[:-anchor_size]
    hashes *= inverses[: len(hashes)]

    minima = (hashes >> _POSITION_BITS << _POSITION_BITS) | positions[: len(hashes)]
    n_covered = 1
    n_candidates = window_size - anchor_size + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    run_starts = np.flatnonzero(run_start_mask(minima))
    anchors = (minima[run_starts] % (1 << _POSITION_BITS)).astype(np.int64)
    return start + run_starts, start + anchors, hashes[anchors]


@lru_cache(maxsize=1)
def _get_rolling_hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the powers of the hash base, the powers of its modular inverse, and the positions."""
    positions = np.arange(1 << _POSITION_BITS, dtype=np.uint64)
    inverse = np.uint64(pow(_HASH_BASE, -1, 1 << 64))
    return np.uint64(_HASH_BASE) ** (positions + 1), inverse**positions, positions
