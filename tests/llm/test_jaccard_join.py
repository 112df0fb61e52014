"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, lit

from tests.brute_force import find_connected_components
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm.count_tree import CountTree, meets_jaccard_threshold
from tillroll.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    link_documents,
)
from tillroll.llm.queries import similar_documents
from tillroll.llm.words import NON_SPACE, Words, ngrams


def make_edge_case_corpus() -> list[tuple]:
    """Build ``(doc_id, text)`` rows that cover the similarity join's edge cases.

    Includes near duplicates around the threshold, a chain of successive edits, templated documents,
    a heavily duplicated text (hot key), unusual texts, and null or duplicate ids.
    """
    rng, texts = Random(1), []
    for n_words, n_copies in [(60, 70), (25, 15), (200, 15)]:
        original = generate_prose(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(4)) for _ in range(n_copies)
        ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    long_text = generate_prose(rng, 60_000)
    footer = generate_prose(rng, 40)
    texts += [long_text, apply_random_edits(rng, long_text, 50), *[texts[3]] * 80]
    texts += [f"{generate_prose(rng, n)} {footer}" for n in range(1, 12)]
    template = generate_prose(rng, 60)
    texts += [template, *(f"{template} number{n}" for n in range(20))]
    texts += [
        f"{template} {generate_prose(rng, size)}" for size in (5, 5, 10, 10, 30, 30)
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        " \t\n",
        "one",
        "ONE ",
        "one two",
        "two one",
        "É a",
        "é a",
    ]
    texts += ["a\x1cb", "a b", "a\xa0b", "a a a a a a", "a a a a a a a", "nul\0", "nul"]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return rows + [
        rows[0],
        (rows[1][0], "another text"),
        (None, texts[5]),
        (None, "no id at all"),
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(
            5,
            0.8,
            token_groups=16,
            slice_sets=9,
            slice_shingles=50_000,
            block_bytes=9000,
        ),
        SimilarityConfig(1, 0.5),
    ],
)
def test_links_match_brute_force(spark, similarity):
    rows = make_edge_case_corpus()
    actual_df = link_documents(
        with_conflicting_columns(documents(spark, rows)), similarity
    )
    expected = brute_force.expected_document_links(
        rows, similarity.shingle_words, similarity.threshold
    )
    assert_same_rows(actual_df.collect(), expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    rows = [(n_words, " ".join(words[:n_words])) for n_words in (12, 11, 10)]
    actual_df = link_documents(documents(spark, rows), SimilarityConfig(3, 0.9))
    assert_same_rows(
        actual_df.collect(), [(12, 10, 11, 1), (11, 9, 11, 1), (10, 8, 10, 0)]
    )


def test_large_templated_cluster_avoids_pairwise_comparison(spark):
    template = generate_prose(Random(3), 50)
    n_docs = 60_000
    text_col = concat_ws(" ", lit(template), "id").alias("text")
    actual_df = link_documents(
        spark.range(n_docs).select(col("id").alias("doc_id"), text_col)
    )
    assert actual_df.drop("doc_id").distinct().collect() == [(47, 0, n_docs - 1)]


def test_deduplication_keeps_one_row_per_component(spark, no_shortcuts):
    rows = make_edge_case_corpus()
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    components = find_connected_components(
        range(len(rows)), brute_force.find_similar_pairs(rows, 5, 0.8)
    )
    ids_per_component = (
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    )
    actual = deduplicated_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        min(doc_ids, default=None) for doc_ids in ids_per_component
    )
    assert deduplicated_df.dtypes == docs_df.dtypes and {
        row[:2] for row in actual
    } <= set(rows)
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_table(spark):
    assert link_documents(documents(spark, [])).collect() == []


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir("sf0.01"), "documents", "doc_id", "text")
    actual_df = similar_documents(spark, sample_dir("sf0.01"))
    assert_same_rows(
        actual_df.collect(), brute_force.expected_document_links(rows, 3, 0.9)
    )


def test_count_tree_returns_exactly_the_pairs_within_jaccard_bound():
    rng = np.random.default_rng(2)
    threshold = Fraction(4, 5)
    points = rng.integers(0, 9, (12, 6)).repeat(25, axis=0) + rng.integers(
        0, 3, (300, 6)
    )
    sizes = points.sum(axis=1)
    expected = [
        (i, j)
        for i, j in combinations(range(300), 2)
        if meets_jaccard_threshold(
            np.minimum(points[i], points[j]).sum(), sizes[i] + sizes[j], threshold
        )
    ]
    batches = CountTree(points, sizes).pairs_within(threshold)
    assert (
        sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
        == expected
    )
    assert 0 < len(expected) < 10_000


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbé\0 \n\x0b\x1c", max_size=40)), st.integers(1, 4)
)
def test_hashes_are_equal_iff_shingles_are_equal(texts, shingle_size):
    hashed = ngrams(
        Words(pa.array(texts, pa.string()), NON_SPACE).hashed(), shingle_size
    )
    tokens_per_doc = (
        brute_force.split_on_whitespace(brute_force.lowered(text)) for text in texts
    )
    shingles_per_doc = [
        brute_force.make_ngrams(doc, min(shingle_size, len(doc))) if doc else []
        for doc in tokens_per_doc
    ]
    assert hashed.sizes.tolist() == list(map(len, shingles_per_doc))
    all_shingles = [shingle for doc in shingles_per_doc for shingle in doc]
    assert (
        len(set(zip(all_shingles, hashed.values)))
        == len(set(all_shingles))
        == len(set(hashed.values))
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
