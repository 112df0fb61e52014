"""Tests for license scanning against a brute-force comparison of all blocks and templates."""

import math
from random import Random

import pytest

from tests.builders import to_sorted_tuples
from tests.comparison import assert_same_rows
from tests.llm.brute_force import plain_words, make_ngrams
from tests.llm.builders import (
    documents,
    apply_random_edits,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm.license_notices import PHRASES, TEMPLATES
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.queries import document_licenses

TOKEN_SETS = [
    (label, set(make_ngrams(plain_words(text), 2))) for label, text in TEMPLATES
]
STRIDE = math.ceil(1.25 * max(len(plain_words(text)) for _, text in TEMPLATES))


def expected_scan_result(
    doc_id: int | None, text: str | None, percent: int = 80
) -> tuple:
    words = plain_words(text)
    phrase_matches = [
        (start, label)
        for label, phrase in PHRASES
        for start, ngram in enumerate(make_ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    bigrams = make_ngrams(words, 2)
    template_matches = set()
    for block_start in range(0, len(bigrams), STRIDE):
        block = set(bigrams[block_start : block_start + 2 * STRIDE])
        for label, template_bigrams in TOKEN_SETS:
            if 100 * len(block & template_bigrams) >= percent * len(template_bigrams):
                template_matches.add(
                    (
                        block_start,
                        label,
                        len(block & template_bigrams) / len(template_bigrams),
                    )
                )
    starts = [start for start, _ in phrase_matches]
    base_labels = {label for _, label in phrase_matches}
    return (
        *(
            doc_id,
            len(words),
            len(phrase_matches),
            min(starts, default=None),
            max(starts, default=None),
        ),
        ",".join(sorted(base_labels)),
        ",".join(sorted(base_labels | {label for _, label, _ in template_matches})),
        max((containment for _, _, containment in template_matches), default=0.0),
        sorted(template_matches),
    )


@pytest.mark.parametrize("percent", [80, 50])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = Random(1)
    notices = [
        apply_random_edits(rng, text, rng.randrange(3)) for _, text in TEMPLATES * 4
    ]
    texts = [
        f"{generate_prose(rng, rng.randrange(150))} {notice} {generate_prose(rng, 20)}"
        for notice in notices
    ]
    texts += [None, "", "mit", "license", "MIT\n_License mit license"]
    texts += ["MIT Licenseé", "mit\xa0license"]
    texts.append(generate_prose(rng, 50_000) + " general-public-LICENSE")
    rows = [(i % 100 or None, text) for i, text in enumerate(texts)] + [(1, texts[1])]
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), containment=percent / 100
    )
    assert_same_rows(
        result_df.collect(), [expected_scan_result(*row, percent) for row in rows]
    )


def test_detects_multiline_notice_without_license_name(spark):
    notice = next(
        text for label, text in TEMPLATES if text.startswith("Permission is hereby")
    )
    wrapped = notice.replace(", ", ",\n * ").replace("person", "human")
    result_df = scan_licenses(
        documents(spark, [(1, wrapped), (2, "Licensed under CC BY-NC 4.0.")])
    )
    assert to_sorted_tuples(result_df, "doc_id", "base_labels", "labels") == [
        (1, "", "mit"),
        (2, "", "cc-by-nc"),
    ]


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), templates=[("own", "copyleft")])


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir("sf0.01"), "documents", "doc_id", "text")
    result_df = document_licenses(spark, sample_dir("sf0.01"))
    assert_same_rows(
        result_df.collect(), [expected_scan_result(*row)[:-1] for row in rows]
    )
