"""Smith-Waterman local alignment of two word sequences, using memory linear in one of them."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The score of the best local alignment and the half-open passage range it covers."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Locally align ``item`` with ``passage``, breaking ties by earliest end position."""
    score, item_end, end = _find_best_end(item, passage)
    length = _find_best_end(item[:item_end][::-1], passage[:end][::-1])[2]
    return Alignment(score, end - length, end)


def _find_best_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best alignment's score and its exclusive end positions in the item and passage."""
    best = (0, 0, 0)
    row = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(row))
    for item_end, word in enumerate(item.tolist(), 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # The gap penalty is linear, so one running maximum covers all gaps along the row.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), item_end, end)
    return best
