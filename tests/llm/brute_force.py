"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

from tests.brute_force import find_connected_components

Docs = Sequence[tuple[int | None, str | None]]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowered(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def make_ngrams(items: Sequence, n: int) -> list[tuple]:
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_on_whitespace(lowered(text))
    return set(make_ngrams(words, min(shingle_size, len(words)))) if words else set()


def find_similar_pairs(
    docs: Docs, shingle_size: int, threshold: float
) -> list[tuple[int, int]]:
    """Compare all pairs of rows and return the index pairs that meet the Jaccard threshold."""
    shingle_sets = [shingles(text, shingle_size) for _, text in docs]
    min_jaccard = Fraction(str(threshold))
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator
    return [
        (i, j)
        for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2)
        if x and denominator * min(len(x), len(y)) >= numerator * max(len(x), len(y))
        if denominator * (overlap := len(x & y))
        >= numerator * (len(x) + len(y) - overlap)
    ]


def expected_document_links(
    docs: Docs, shingle_size: int, threshold: float
) -> list[tuple]:
    """Return each document's id, shingle count, component id and degree in the similarity graph."""
    edges = find_similar_pairs(docs, shingle_size, threshold)
    degree = Counter(node for edge in edges for node in edge)
    rows = []
    for component in find_connected_components(range(len(docs)), edges):
        component_id = min(
            (docs[node][0] for node in component if docs[node][0] is not None),
            default=None,
        )
        rows += [
            (
                docs[i][0],
                len(shingles(docs[i][1], shingle_size)),
                component_id,
                degree[i],
            )
            for i in component
        ]
    return rows


def expected_repeat_removal(
    docs: Docs, window_size: int, keep_first: bool
) -> list[tuple]:
    """Return each document's id, removed spans and remaining bytes by enumerating every window."""
    texts = [(text or "").encode() for _, text in docs]
    sort_keys = [
        (i is None, i or 0, sha256(text).digest()) for (i, _), text in zip(docs, texts)
    ]
    occurrences = defaultdict(list)
    for sort_key, text in zip(sort_keys, texts):
        for offset in range(len(text) - window_size + 1):
            occurrences[text[offset : offset + window_size]].append((sort_key, offset))
    first_occurrences = {
        window: min(positions)
        for window, positions in occurrences.items()
        if len(positions) > 1
    }

    rows = []
    for (doc_id, _), sort_key, text in zip(docs, sort_keys, texts):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - window_size + 1):
            first_occurrence = first_occurrences.get(
                text[offset : offset + window_size]
            )
            if first_occurrence and not (
                keep_first and first_occurrence == (sort_key, offset)
            ):
                removal_mask[offset : offset + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        rows.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return rows


def compute_base_metrics(text: str | None) -> tuple:
    """Return the base quality metrics of a text.

    The tuple holds the counts of words, word characters, symbols, duplicate lines and words in
    repeated 8-grams, followed by a flag for whether the text fails a hard quality rule.
    """
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = make_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def local_alignment_score(left: Sequence, right: Sequence) -> int:
    best_score, row = 0, [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for j, b in enumerate(right, 1):
            row.append(
                max(
                    0,
                    prev_row[j] - 1,
                    row[-1] - 1,
                    prev_row[j - 1] + (2 if a == b else -1),
                )
            )
        best_score = max(best_score, *row)
    return best_score
