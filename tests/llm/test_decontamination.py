"""Tests for contamination detection, using synthetic documents with injected benchmark items."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import to_sorted_tuples
from tests.llm.brute_force import local_alignment_score, plain_words
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    make_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm.alignment import align
from tillroll.llm.decontamination import drop_contaminated, flag_contamination
from tillroll.llm.queries import benchmark_leaks


def benchmark(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


def test_edited_copy_scores_match_full_alignment(spark, either_way):
    rng = Random(1)
    items = [generate_prose(rng, rng.randrange(25, 60)) for _ in range(20)]
    leaks = [
        apply_random_edits(rng, item, index % 7) for index, item in enumerate(items)
    ]
    texts = [
        f"{generate_prose(rng, 9 * i)} {leak} {generate_prose(rng, 30)}"
        for i, leak in enumerate(leaks)
    ]
    texts += [generate_prose(rng, 300) for _ in range(30)]
    actual_df = flag_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )

    expected = [(index, False, None, 0.0) for index in range(len(texts))]
    for index, item in enumerate(map(plain_words, items)):
        score = local_alignment_score(item, plain_words(texts[index])) / 2 / len(item)
        expected[index] = (index, True, index, score)
    assert (
        to_sorted_tuples(actual_df, "doc_id", "contaminated", "item_id", "score")
        == expected
    )


def test_handles_edge_case_documents_and_items(spark):
    rng = Random(2)
    item = generate_prose(rng, 30)
    long_item = generate_prose(rng, 500)
    prefix = generate_prose(rng, 80_000)
    items = [(8, item), (7, item), (None, long_item), (1, None), (2, ""), (3, "the")]
    items.append((4, "Où est Léa ?"))
    rows = [
        (1, f"{prefix} {item}"),
        *[(2, item.upper().replace(" ", " —\n"))] * 200,
        (None, f"{' '.join(long_item.split()[100:150])} OÙ EST LÉA"),
        (3, " ".join(item.split()[:7])),
        (4, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = flag_contamination(
        docs_df, with_conflicting_columns(benchmark(spark, items))
    ).collect()
    columns = (
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "first_word",
        "last_word",
    )
    assert len(actual) == len(rows) and {
        tuple(row[name] for name in columns) for row in actual
    } == {
        (1, True, 1, 7, 80_000, 80_029),
        (2, True, 1, 7, 0, 29),
        (None, True, 2, 4, 50, 52),
        (3, False, 0, None, None, None),
        (4, False, 0, None, None, None),
    }
    assert_conflicting_columns_preserved(actual, replaced=["score"])


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b c")])
    benchmark_df = benchmark(spark, [(1, "a b c")])
    assert (
        drop_contaminated(docs_df, benchmark(spark, [])).collect() == docs_df.collect()
    )
    assert flag_contamination(documents(spark, []), benchmark_df).collect() == []


def test_matches_substring_search_on_sample_data(spark, sample_dir):
    def read_normalized_texts(table: str, id_column: str) -> dict[int, str]:
        rows = read_sample_rows(sample_dir("sf0.01"), table, id_column, "text")
        return {row_id: f" {' '.join(plain_words(text))} " for row_id, text in rows}

    items = read_normalized_texts("benchmark", "item_id").values()
    docs = read_normalized_texts("documents", "doc_id")
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in docs.items()
    )
    actual_df = benchmark_leaks(spark, sample_dir("sf0.01"))
    assert to_sorted_tuples(actual_df, "doc_id", "contaminated") == expected and any(
        flag for _, flag in expected
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=30)
)
def test_alignment_matches_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert score == local_alignment_score(item, passage)
    assert score == local_alignment_score(item, passage[start:end])
