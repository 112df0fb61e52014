"""Tests for toxicity scoring. The insults and surrounding sentences are synthetic test data."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import to_sorted_tuples
from tests.llm.brute_force import edit_distance
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    documents,
    make_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm.levenshtein import LexiconAutomaton, Term
from tillroll.llm.queries import toxic_documents
from tillroll.llm.toxicity import build_lexicon_model, score_toxicity, train_toxicity

TOXIC_TEXTS = [
    "What an idiot.",
    "You are an idiiot",
    "such a MORRON!!",
    "stuuuuupid people",
    "an 1d10t wrote this",
    "that id*ot again",
    "disgustng and patethic",
    "it's that idiot's fault, isn't it",
    'He said "hello" and the moron said "bye".',
    "That is not new. Idiot.",
]
NON_TOXIC_TEXTS = [
    'The word "idiot" comes from Greek.',
    "She read out the note: “you stupid clown”, it began.",
    "They called him a moron, which was unfair.",
    "He is not an idiot.",
    "The crown came closer to a crash while they were discussing it.",
    "We bought 10537 of them.",
    "",
    None,
]


def labels(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def test_flags_misspelled_abuse_but_not_quoted_abuse(spark):
    long_toxic_text = generate_prose(Random(1), 400_000) + " you idiot"
    rows = [
        (None, text)
        for text in [*TOXIC_TEXTS, *NON_TOXIC_TEXTS, long_toxic_text, TOXIC_TEXTS[0]]
    ]
    results = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), build_lexicon_model()
    ).collect()
    assert len(results) == len(rows) and all(0 < row.score < 1 for row in results)
    assert {row.text for row in results if row.score >= 0.3} - {long_toxic_text} == set(
        TOXIC_TEXTS
    )
    (long_text_row,) = (row for row in results if row.text == long_toxic_text)
    assert long_text_row.score > 0.8 and long_text_row.cues == [
        (400_001, "idiot", 0, 1.5)
    ]
    assert_conflicting_columns_preserved(results, replaced=["score"])


def test_training_learns_new_terms_and_benign_fuzzy_matches(spark):
    rng = Random(2)
    injected_terms = ["gronkish", "blorptag", "blorptek", "blorptus", *["moroz"] * 8]
    rows = [
        (
            n,
            f"{generate_prose(rng, 20)} {injected_terms[n % 12]} {generate_prose(rng, 20)}",
        )
        for n in range(180)
    ]
    label_rows = [(n, int(n % 12 < 4)) for n in range(180)] + [
        (0, 0),
        (None, 1),
        (5, None),
        (999, 1),
    ]
    docs_df = documents(spark, [*rows, rows[0], (1, None), (None, "gronkish")])
    model = train_toxicity(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(labels(spark, label_rows)),
    )
    eval_texts = [
        "gronkish",
        "gronkesh",
        "blorptzzy",
        "idiot",
        "moroz",
        generate_prose(rng, 200),
    ]
    scores = to_sorted_tuples(
        score_toxicity(documents(spark, enumerate(eval_texts)), model),
        "doc_id",
        "score",
    )
    assert [score >= 0.3 for _, score in scores] == [
        True,
        True,
        True,
        True,
        False,
        False,
    ]


def test_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "idiot")])
    empty_df = documents(spark, [])
    untrained_model = train_toxicity(empty_df, labels(spark, []))
    assert (
        score_toxicity(docs_df, untrained_model).first()
        == score_toxicity(docs_df, build_lexicon_model()).first()
    )
    assert score_toxicity(empty_df, untrained_model).collect() == []


def test_held_out_precision_and_recall(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in toxic_documents(spark, sample_dir("sf0.1")).collect()
    }
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    label_rows = read_sample_rows(sample_dir("sf0.1"), "labels", "doc_id", "toxic")
    y_true, y_pred = np.array(
        [
            (label, predictions[key].predicted)
            for key, label in label_rows
            if predictions[key].held_out
        ]
    ).T
    assert y_true @ y_pred > 0.9 * max(y_true.sum(), y_pred.sum())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.builds(
            Term,
            st.text("abc", min_size=1, max_size=6),
            st.integers(0, 2),
            st.booleans(),
        )
    ),
    st.lists(st.text("abcd", max_size=8)),
)
def test_automaton_finds_nearest_term_within_max_edit_distance(terms, words):
    def compute_distance(term: Term, word: str) -> int:
        candidates = (
            [word[:end] for end in range(len(word) + 1)] if term.is_stem else [word]
        )
        return min(edit_distance(term.text, candidate) for candidate in candidates)

    automaton = LexiconAutomaton(terms)
    for word in words:
        valid_distances = [
            distance
            for term in terms
            if (distance := compute_distance(term, word)) <= term.edits
        ]
        match = automaton.match(word)
        assert (match and match.edits) == min(valid_distances, default=None)
        assert not match or compute_distance(terms[match.term], word) == match.edits


@pytest.mark.parametrize("limit", [0, 5])
def test_automaton_matches_after_state_cache_eviction(monkeypatch, limit):
    monkeypatch.setattr("tillroll.llm.levenshtein._MAX_TRANSITIONS", limit)
    automaton = LexiconAutomaton([Term("moron", 1)])
    assert list(map(automaton.match, ["moron", "maroon", "morn"])) == [
        (0, 0),
        None,
        (0, 1),
    ]
