"""Tests for repeated passage removal against a brute-force sliding-window reference."""

from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import to_sorted_tuples
from tests.comparison import assert_same_rows
from tests.llm.brute_force import expected_repeat_removal
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm.arrays import Lists
from tillroll.llm.minimizers import split_into_pieces
from tillroll.llm.queries import repeated_passages
from tillroll.llm.repeats import RepeatRule, find_repeats, remove_repeats
from tillroll.llm.suffix_array import find_previous_factors, sort_suffixes


def make_edge_case_corpus(window_size: int) -> list[tuple]:
    """Build rows with roughly window-sized repeats, near-duplicates, periodic text and edge cases."""
    rng = Random(window_size)
    passage = generate_prose(rng, 150)
    original = generate_prose(rng, 200)
    texts = [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(25)]
    for _ in range(40):
        start = rng.randrange(300)
        shared_text = passage[start : start + window_size + rng.randrange(-3, 40)]
        texts.append(
            generate_prose(rng, rng.randrange(9))
            + shared_text
            + generate_prose(rng, rng.randrange(9))
        )
    texts += ["".join(rng.choices("ab\0é", k=rng.randrange(90))) for _ in range(40)]
    texts += [
        "z" * (window_size + 1),
        "y" * window_size,
        "ping pong " * 99,
        "",
        None,
        None,
        "tiny",
        "tiny",
    ]
    texts += [
        generate_prose(rng, 20_000) + passage + generate_prose(rng, 9),
        *[texts[2]] * 30,
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [rows[0], (rows[1][0], texts[7] + "!")]
    return rows + [(None, texts[9]), (None, passage[::-1] * 2)]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize(
    "options",
    [{"min_bytes": 200}, {"min_bytes": 13, "hot_anchor": 6, "block_bytes": 20_000}],
)
def test_removed_spans_match_brute_force(spark, options, keep_first):
    rows = make_edge_case_corpus(options["min_bytes"])
    rule = RepeatRule(keep_first=keep_first, **options)
    results = find_repeats(
        with_conflicting_columns(documents(spark, rows)), rule
    ).collect()
    expected = expected_repeat_removal(rows, rule.min_bytes, keep_first)
    assert_same_rows(
        [(row.doc_id, row.repeats, row.kept_bytes) for row in results], expected
    )
    assert_conflicting_columns_preserved(results)


def test_keeps_first_occurrence_and_respects_utf8_boundaries(spark, no_shortcuts):
    rows = [(3, "ĩshared wordsè!"), (2, "éshared wordsé?"), (4, None), (5, "")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = remove_repeats(docs_df, RepeatRule(min_bytes=8))
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[1],
        (3, "ĩè!"),
        (4, None),
        (5, ""),
    ]
    assert deduplicated_df.dtypes == docs_df.dtypes


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(1, "abcde"), (2, "fghij"), (3, "abcdefghij")]
    result_df = find_repeats(
        documents(spark, rows), RepeatRule(min_bytes=6, keep_first=False)
    )
    assert to_sorted_tuples(result_df, "repeats") == [([],)] * 3


def test_handles_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir("sf0.001"), "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, kept_bytes in expected_repeat_removal(
        rows, 200, keep_first=False
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(
        repeated_passages(spark, sample_dir("sf0.001")).collect(), expected
    )


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=60))
def test_longest_previous_factors(text):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(text))
    suffixes, lcp = sort_suffixes(
        data, starts, len(text) - starts, np.zeros_like(starts)
    )
    assert suffixes.tolist() == sorted(starts, key=lambda pos: text[pos:])
    factors = find_previous_factors(suffixes, lcp, 1)
    max_lengths = np.zeros_like(starts)
    np.maximum.at(max_lengths, factors.start, factors.length)
    assert max_lengths.tolist() == [
        max(
            (
                len(commonprefix([text[pos:], text[prev_pos:]]))
                for prev_pos in range(pos)
            ),
            default=0,
        )
        for pos in starts
    ]


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=50)), st.integers(1, 12))
def test_pieces_cover_each_window_once_and_equal_windows_share_anchor(
    texts, window_size
):
    packed = Lists.of_bytes(pa.array(texts, pa.string()))
    data = packed.values.tobytes()
    starts = []
    anchors = {}
    for start, end, anchor, fingerprint in zip(*split_into_pieces(packed, window_size)):
        for pos in range(start, end - window_size + 1):
            starts.append(pos)
            window_anchor = (anchor - pos, fingerprint)
            assert (
                anchors.setdefault(data[pos : pos + window_size], window_anchor)
                == window_anchor
            )
    bounds = zip(packed.offsets, packed.offsets[1:])
    assert starts == [
        pos
        for doc_start, doc_end in bounds
        for pos in range(doc_start, doc_end - window_size + 1)
    ]
