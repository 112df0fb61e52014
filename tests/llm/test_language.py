"""Tests for language identification on held-out and mixed-language documents."""

import zlib

import numpy as np
import pytest

from tests.builders import to_sorted_tuples
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm.language import (
    identify_languages,
    infer_mixture,
    train_language_model,
)
from tillroll.llm.queries import document_languages

# Synthetic sentences that form the small model's entire training set.
TRAINING_DOCS = [
    (
        1,
        "the quick brown fox jumps over the lazy dog and then runs through the woods",
        "en",
    ),
    (2, "съешь же ещё этих мягких французских булок да выпей чаю", "ru"),
    (3, "今天天气很好，我们一起去公园散步吧。", "zh"),
    (4, None, "nothing"),
    (5, "123", "digits"),
    (None, "no language is given here", None),
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    rows = read_sample_rows(sample_dir("sf0.01"), "documents", "doc_id", "text", "lang")
    masked_rows = [
        (doc_id, text, "secret" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in rows
    ]
    documents(spark, masked_rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = {
        row.doc_id: row for row in document_languages(spark, str(tmp_path)).collect()
    }
    assert all(
        row.held_out == is_held_out(doc_id) and 0 < row.score <= 1
        for doc_id, row in predictions.items()
    )
    is_correct = [
        predictions[doc_id].lang_pred == lang
        for doc_id, _, lang in rows
        if is_held_out(doc_id)
    ]
    assert len(predictions) == len(rows) and np.mean(is_correct) > 0.98


def test_estimates_language_proportions_in_mixed_document(spark, sample_dir):
    rows = read_sample_rows(sample_dir("sf0.01"), "documents", "doc_id", "text", "lang")

    def get_held_out_words(lang: str, count: int) -> list[str]:
        lang_texts = (
            text
            for doc_id, text, label in rows
            if label == lang and is_held_out(doc_id)
        )
        return [word for word in " ".join(lang_texts).split() if word.isalpha()][:count]

    texts = [
        get_held_out_words("fr", 300)
        + get_held_out_words("de", 600)
        + get_held_out_words("es", 100),
        get_held_out_words("de", 500) + ["the"],
    ]
    model = train_language_model(
        documents(spark, [row for row in rows if not is_held_out(row[0])])
    )
    result_df = identify_languages(
        documents(spark, enumerate(map(" ".join, texts))), model
    )
    mixed, monolingual = result_df.orderBy("doc_id").collect()
    assert mixed.lang_pred == "de" and monolingual.languages == [("de", 1.0)]
    # Some of these documents quote English, so it may appear as a fourth language.
    assert dict(mixed.languages[:3]) == pytest.approx(
        {"de": 0.6, "fr": 0.3, "es": 0.1}, abs=0.05
    )


def test_handles_edge_case_rows(spark):
    model = train_language_model(
        with_conflicting_columns(documents(spark, TRAINING_DOCS))
    )
    assert model.languages == ["en", "ru", "zh"]
    cases = {
        "THE LAZY FOX": "en",
        "МЯГКИХ булок": "ru",
        "我们去公园": "zh",
        "the dog " * 400_000: "en",
    }
    cases |= dict.fromkeys(
        [None, "", "12 + ٣ — 😀", "\N{COMBINING ACUTE ACCENT}"], "und"
    )
    rows = [(None, text, "misleading") for text in [*cases, "THE LAZY FOX"]]
    results = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert len(results) == len(rows) and all(
        row.lang_pred == cases[row.text] for row in results
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in results)
    assert_conflicting_columns_preserved(results, replaced=["score"])


def test_handles_ties_and_empty_input(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    empty_df = documents(spark, [])
    result_df = identify_languages(docs_df, train_language_model(docs_df))
    assert to_sorted_tuples(result_df, "lang_pred", "score") == [("a", 0.5)] * 2
    assert (
        to_sorted_tuples(
            identify_languages(docs_df, train_language_model(empty_df)), "lang_pred"
        )
        == [("und",)] * 2
    )
    assert identify_languages(empty_df, train_language_model(docs_df)).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(documents(spark, TRAINING_DOCS), hash_bits=23)


def test_mixture_includes_language_only_if_gain_exceeds_penalty():
    log_likelihoods = np.log(
        np.repeat([[1, 1e-3, 1e-3], [1e-3, 1, 1e-3]], [90, 10], axis=0)
    )
    assert infer_mixture(log_likelihoods, penalty=30)[0] == pytest.approx(
        [0.9, 0.1, 0], abs=0.01
    )
    assert infer_mixture(log_likelihoods, penalty=40)[0].tolist() == [1, 0, 0]
