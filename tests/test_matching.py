"""Tests that optimized matching jobs agree with brute-force, all-pairs implementations."""

import re
from collections import Counter
from itertools import combinations
from random import Random
from unicodedata import normalize

import pytest

from tests.brute_force import find_connected_components, is_one_edit_apart
from tests.builders import (
    line,
    message,
    stored,
    table,
    to_sorted_tuples,
    write_data_folder,
)
from tests.comparison import assert_matches_sql
from tillroll.operators import baskets, matching
from tillroll.operators.alternatives import cheaper_alternatives
from tillroll.plans.sql import load_statement
from tillroll.sources.tables import DataFolder


def add_random_typo(rng: Random, name: str) -> str:
    """Simulate an OCR error by inserting, deleting or replacing at most one character."""
    index = rng.randrange(len(name) + 1)
    return (
        name[:index]
        + rng.choice(["", "a", "É", "1", " "])
        + name[index + rng.randrange(2) :]
    )


def get_most_frequent(counts: Counter):
    return min(counts, key=lambda name: (-counts[name], name), default=None)


def test_product_name_groups_match_brute_force(spark, either_way):
    rng = Random(6)
    names = ["LECHE ENTERA 1L", "ACEITE 500", "SAL FINA", "€", "", "larga " * 30]
    for _ in range(250):
        names.append(add_random_typo(rng, rng.choice(names)))
    lines = [
        line(rng.choice(names), "1", rng.choice(["a", "b", None])) for _ in range(900)
    ]
    name_counts = Counter(entry["name"] for entry in lines)
    match_keys = {
        name: re.sub("[^a-z0-9]", "", normalize("NFD", name).lower())
        for name in name_counts
    }

    def is_match(left: str, right: str) -> bool:
        same_digits = re.findall("[0-9]", left) == re.findall("[0-9]", right)
        is_fuzzy_match = (
            min(len(left), len(right)) >= 8
            and same_digits
            and is_one_edit_apart(left, right)
        )
        return is_fuzzy_match or left == right != ""

    expected = []
    edges = [
        (a, b)
        for a, b in combinations(name_counts, 2)
        if is_match(match_keys[a], match_keys[b])
    ]
    for group in find_connected_components(name_counts, edges):
        canonical = get_most_frequent(
            Counter({name: name_counts[name] for name in group})
        )
        category_counts = Counter(
            e["category"] for e in lines if e["name"] in group and e["category"]
        )
        expected += [
            (
                name,
                name_counts[name],
                canonical,
                len(group),
                get_most_frequent(category_counts),
            )
            for name in group
        ]

    result_df = matching.unify_product_names(
        table(spark, "silver_tickets", [stored(*lines, None)])
    )
    assert to_sorted_tuples(result_df) == sorted(expected)


def test_transitive_matches_are_grouped_as_one_receipt(spark):
    fields = {"supermarket": "s", "time": "t", "location": "l", "total": 0}
    chained_messages = []
    for offset in range(1, 30):
        fields[matching.RECEIPT_MATCH_FIELDS[offset % 4]] = offset
        chained_messages.append(
            message(offset, **fields, date=["2025-1-2", "2025-01-02"][offset % 2])
        )
    incomplete_messages = [
        message(offset, time="null", location="", total=1) for offset in (40, 41)
    ]
    groups_df = matching.same_receipt_groups(
        table(spark, "ticket_messages", chained_messages + incomplete_messages)
    )
    expected = [(offset, 1, 29, offset == 29) for offset in range(1, 30)]
    assert to_sorted_tuples(groups_df) == [
        *expected,
        (40, 40, 1, True),
        (41, 41, 1, True),
    ]


@pytest.mark.parametrize("subset_words", [3, 4, 9, 12])
def test_alternatives_are_exact_for_names_of_any_length(spark, tmp_path, subset_words):
    rng = Random(7)
    names = (
        " ".join(
            [rng.choice("Xxy"), *rng.choices("abcdefghijklmx", k=rng.randrange(16))]
        )
        for _ in range(400)
    )
    ticket = stored(*(line(name, str(rng.randrange(1, 9))) for name in names))
    data_dir = write_data_folder(tmp_path, silver_tickets=[ticket] * 3)
    silver_df = DataFolder(spark, data_dir).read("silver_tickets")
    result_df = cheaper_alternatives(silver_df, subset_words=subset_words)
    assert_matches_sql(result_df, load_statement("cheaper_alternatives"), data_dir)


def test_alternatives_are_exact_for_long_names_with_unique_tokens(
    spark, tmp_path, either_way
):
    rng = Random(9)
    templates = [[f"w{n}" for n in range(start, start + 14)] for start in (0, 2, 4, 30)]
    tokenized_names = [
        [
            "hamper",
            *rng.choice(templates),
            *(f"lot{n}-{k}" for k in range(rng.randrange(9))),
        ]
        for n in range(300)
    ]
    tokenized_names += [
        [head, *reversed(rest)] for head, *rest in tokenized_names[:100]
    ]
    ticket = stored(
        *(
            line(" ".join(tokens), str(rng.randrange(1, 30)))
            for tokens in tokenized_names
        )
    )
    data_dir = write_data_folder(tmp_path, silver_tickets=[ticket] * 3)
    result_df = cheaper_alternatives(DataFolder(spark, data_dir).read("silver_tickets"))
    assert_matches_sql(result_df, load_statement("cheaper_alternatives"), data_dir)


def test_alternatives_avoid_all_pairs_comparison_for_many_similar_long_names(
    spark, tmp_path
):
    common_prefix = " ".join(f"w{n}" for n in range(15))
    lines = [line(f"{common_prefix} lot{n}", str(n + 1)) for n in range(30_000)]
    tickets = [
        stored(*lines[start : start + 100]) for start in range(0, len(lines), 100)
    ]
    data_dir = write_data_folder(tmp_path, silver_tickets=tickets)
    result_df = cheaper_alternatives(
        DataFolder(spark, data_dir).read("silver_tickets"), min_lines=1
    )
    counts_df = result_df.groupBy("alternative", "similarity").count()
    assert to_sorted_tuples(counts_df) == [(f"{common_prefix} lot0", 15 / 17, 29_999)]


def test_large_baskets_are_not_truncated(spark, tmp_path):
    rng = Random(8)
    sizes = [130, 129, 128, 65, 64, 100, *[6] * 200]
    tickets = [
        stored(*(line(f"P{n}") for n in rng.sample(range(160), size))) for size in sizes
    ]
    data_dir = write_data_folder(tmp_path, silver_tickets=tickets + tickets[-20:])
    silver_df = DataFolder(spark, data_dir).read("silver_tickets")
    for operator in (baskets.products_bought_together, baskets.frequent_baskets):
        assert_matches_sql(
            operator(silver_df), load_statement(operator.__name__), data_dir
        )
