"""Tests for quality rules against brute-force counts and sample labels. Junk text is synthetic."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import to_sorted_tuples
from tests.comparison import assert_same_rows
from tests.llm.brute_force import compute_base_metrics
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm.quality import (
    assess_quality,
    jensen_shannon_distance,
    drop_low_quality_documents,
    build_language_profiles,
    word_histogram,
)
from tillroll.llm.queries import document_quality

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def references(spark):
    """Build language profiles. A third of the corpus is duplicate spam, which must not skew them."""
    rng = Random(1)
    texts = [generate_prose(rng, 200) for _ in range(40)] + [
        "BUY$$$ NOW### " * 100
    ] * 20
    return build_language_profiles(
        documents(spark, [(1, text, "en") for text in texts])
    )


def test_base_metrics_match_brute_force(spark, references):
    rng = Random(2)
    fragments = [*"aaa    \n\t\x0b\xa0\x1c", "b#", "😀<", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(5, 60)]
    long_text = generate_prose(rng, 100_000)
    texts += [None, "", " \n \n", "w " * 8, "w " * 9, "x\n\nx\n x"]
    texts.append(f"{long_text} {long_text[:999]}")
    rows = [(i % 50 or None, text, "en") for i, text in enumerate(texts + texts[:3])]
    results = assess_quality(
        with_conflicting_columns(documents(spark, rows)), references
    ).collect()
    metrics = [
        (row.doc_id, *(row[name] for name in BASE_METRIC_COLUMNS)) for row in results
    ]
    assert_same_rows(
        metrics, [(doc_id, *compute_base_metrics(text)) for doc_id, text, _ in rows]
    )
    assert all(row.kept is False for row in results if row.base_failed)
    assert_conflicting_columns_preserved(results, replaced=["n_words", "kept"])


def test_divergence_rejects_outliers_that_pass_base_rules(spark, references):
    text = generate_prose(Random(3), 300)
    without_function_words = " ".join(word for word in text.split() if len(word) > 5)
    rows = [
        (1, text, "en"),
        (2, text.upper(), "en"),
        (3, text.replace(" ", "%%% "), "en"),
        (4, without_function_words, "en"),
        (5, without_function_words, None),
        (6, text.upper(), "unheard of"),
        (7, " ".join(without_function_words.split()[:21]), "en"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert (
        to_sorted_tuples(assess_quality(docs_df, references), "base_failed")
        == [(False,)] * 7
    )
    filtered_df = drop_low_quality_documents(docs_df, references)
    assert (
        to_sorted_tuples(filtered_df, "doc_id") == [(1,), (5,), (7,)]
        and filtered_df.dtypes == docs_df.dtypes
    )


def test_applies_only_base_rules_without_language_profiles(spark):
    docs_df = documents(
        spark, [(1, generate_prose(Random(4), 50).upper(), "en"), (2, None, None)]
    )
    result_df = assess_quality(docs_df, build_language_profiles(docs_df))
    assert to_sorted_tuples(result_df, "doc_id", "kept", "char_distance") == [
        (1, True, None),
        (2, False, None),
    ]
    empty_df = documents(spark, [])
    assert assess_quality(empty_df, build_language_profiles(empty_df)).collect() == []


def test_word_histogram_counts_only_whole_words(spark):
    rng = Random(5)
    common_words = ["a", "aa", "él", "的"]
    word_lists = [
        rng.choices([*common_words, "aaa", "ba", "l", "élan"], k=size)
        for size in range(40)
    ]
    df = spark.createDataFrame(
        [(words,) for words in word_lists], "words array<string>"
    )
    for words, histogram in df.select(
        "words", word_histogram(df.words, lit(common_words))
    ).collect():
        expected = [words.count(word) for word in common_words]
        assert histogram == [*expected, len(words) - sum(expected)]


def test_jensen_shannon_distance(spark):
    p = np.array([0.5, 0.3, 0.2])
    q = np.array([0.1, 0.1, 0.8])
    divergence = (p @ np.log2(2 * p / (p + q)) + q @ np.log2(2 * q / (p + q))) / 2
    pairs = [([5, 3, 2], [1, 1, 8]), ([1, 2], [2, 4]), ([1, 0], [0, 7])]
    result_df = spark.range(1).select(
        *(jensen_shannon_distance(*map(lit, pair)) for pair in pairs)
    )
    assert list(result_df.first()) == pytest.approx([divergence**0.5, 0, 1])


def test_matches_sample_labels_without_python_udfs_or_hash_shuffle(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    result_df = document_quality(spark, data_dir)
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        assert tuple(
            results_by_id[doc_id][name] for name in BASE_METRIC_COLUMNS
        ) == compute_base_metrics(text)
    labels = read_sample_rows(data_dir, "labels", "doc_id", "quality")
    is_correct = [
        results_by_id[key].kept == bool(label)
        for key, label in labels
        if results_by_id[key].n_words >= 20
    ]
    assert np.mean(is_correct) > 0.98
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", plan)
