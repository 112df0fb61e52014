"""Tests for message parsing, reply parsing and gold metrics. The malformed JSON is synthetic."""

import json
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import (
    line,
    message,
    make_raw_message,
    reply,
    stored,
    table,
    to_sorted_tuples,
)
from tests.comparison import assert_same_rows
from tillroll.operators import tickets
from tillroll.operators.line_spend import spend_by_category
from tillroll.operators.replies import parse_replies, recover_json
from tillroll.schemas import LINE_FIELDS, TICKET_FIELDS

COMPLETE_TICKET_JSON = (
    '{"supermarket": "S\\u00faper", "till": {"a": [1, true]}, '
    '"items": [{"name": "A", "quantity": 1.5, "discount": null}, null], "total": -12.5e1}'
)


def parse_message_rows(spark, rows):
    return tickets.parse_messages(table(spark, "ticket_messages", rows))


def test_truncated_message_parses_to_all_nulls(spark):
    parsed_df = parse_message_rows(
        spark,
        [
            make_raw_message(end, COMPLETE_TICKET_JSON[:end].encode())
            for end in range(len(COMPLETE_TICKET_JSON))
        ],
    )
    assert set(to_sorted_tuples(parsed_df, "is_object", *TICKET_FIELDS)) == {
        (False, *[None] * 10)
    }


def test_invalid_array_nulls_only_its_own_field(spark):
    invalid_items = ["null", 3, {"name": "A"}, [1], [{"name": "A"}, "x"]]
    rows = [message(n, items=items, total=2) for n, items in enumerate(invalid_items)]
    actual = to_sorted_tuples(
        parse_message_rows(spark, rows), "is_object", "supermarket", "items", "total"
    )
    assert set(actual) == {(True, "Sol", None, "2")}


def test_silver_json_quotes_scalars_and_omits_null_fields(spark):
    silver = tickets.to_silver(
        parse_message_rows(spark, [make_raw_message(1, COMPLETE_TICKET_JSON.encode())])
    )
    assert to_sorted_tuples(silver, "supermarket", "items", "taxes", "total") == [
        ("Súper", '[{"name":"A","quantity":"1.5"},null]', None, -125.0)
    ]


def test_numeric_literals_are_preserved_verbatim(spark):
    literals = [
        "1",
        "-7",
        "9.0",
        "0.233",
        "12.30",
        "12345678.9",
        "0.0005",
        "1e2",
        "0." + "3" * 30,
    ]
    template = (
        '{"location": "a\\": 1.50, b", "items": [{"quantity": %s}], "points": [1.50]}'
    )
    rows = [
        make_raw_message(n, (template % literal).encode())
        for n, literal in enumerate(literals)
    ]
    actual = to_sorted_tuples(
        parse_message_rows(spark, rows), "msg_offset", "location", "items.quantity"
    )
    assert actual == [
        (n, 'a": 1.50, b', [literal]) for n, literal in enumerate(literals)
    ]
    assert (
        not parse_message_rows(
            spark, [make_raw_message(1, (template % "01.50").encode())]
        )
        .first()
        .is_object
    )


def test_reports_accept_serialized_and_decoded_tickets(spark):
    rows = [
        stored(
            line("B", "1", "x"),
            line("A", "1", "y"),
            line("C", "1", "x"),
            None,
            line(None),
        )
    ]
    silver = table(spark, "silver_tickets", rows * 2)
    expected = [(None, 0, 2), ("x", 4, 2), ("y", 2, 2)]
    for df in (silver, tickets.decode_silver(silver)):
        assert (
            to_sorted_tuples(spend_by_category(df), "category", "num_items", "tickets")
            == expected
        )


def test_recover_json_classifies_reply_outcomes(spark):
    cases = {
        '{"a": "}"}': "ok",
        'Claro:\n```json\n{"a": 1}\n```': "ok",
        '[{"a": 1}]': "ok",
        '{"a": 1, "a": 2}': "ok",
        '{"total": [1], "items": "none"}': "ok",
        "{ \n}": "empty",
        '{"a": 1} {"b": 2}': "invalid",
        '{"a": 1}, {"b": 2}': "invalid",
        '{"a": 1}, "b": {}': "invalid",
        '{"a": 1}]}': "invalid",
        '{"a": 1}}': "invalid",
        '{"a": [{"b": 1}': "invalid",
        "{'a': 1}": "invalid",
        '{"a": 1,}': "invalid",
        '{"a": NaN}': "invalid",
        '{"a": 1 /* one */}': "invalid",
        "} {": "no_braces",
        "": "no_braces",
        None: "no_reply",
    }
    replies = table(
        spark, "extractor_replies", [reply(n, text) for n, text in enumerate(cases)] * 2
    )
    outcomes = [outcome for _, outcome, _ in to_sorted_tuples(recover_json(replies))]
    assert dict(zip(cases, outcomes, strict=True)) == cases


def test_nested_syntax_error_in_reply_nulls_all_fields(spark):
    text = """{"supermarket": "Sol", "items": [{"name": 'Pan'}]}"""
    parsed_df = parse_replies(table(spark, "extractor_replies", [reply(1, text)]))
    assert to_sorted_tuples(parsed_df, "outcome", "supermarket", "items") == [
        ("invalid", None, None)
    ]


def test_reply_validation_matches_strict_parser_on_fuzzed_json(spark):
    rng, texts = Random(11), []
    for _ in range(4000):
        text = COMPLETE_TICKET_JSON
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(1, len(text) - 1)
            noise = rng.choice(["", *'{}[]",:0.e\\ '])
            text = text[:position] + noise + text[position + rng.randrange(2) :]
        texts.append(text)

    def is_json(text: str) -> bool:
        try:
            return bool(json.loads(text))
        except ValueError:
            return False

    replies = table(
        spark, "extractor_replies", [reply(n, text) for n, text in enumerate(texts)]
    )
    outcomes = to_sorted_tuples(parse_replies(replies), "upload_id", "outcome")
    assert [
        texts[n] for n, outcome in outcomes if (outcome == "ok") != is_json(texts[n])
    ] == []


def test_arbitrary_items_value_does_not_affect_sibling_fields(spark):
    rng = Random(12)

    def generate_value(depth: int):
        kind = rng.randrange(4 if depth else 1)
        if kind == 0:
            return rng.choice([None, None, "", "x", 1, True])
        if kind == 1:
            return [generate_value(depth - 1) for _ in range(rng.randrange(3))]
        return {
            key: generate_value(depth - 1)
            for key in rng.sample(["name", "total", "items"], 2)
        }

    def count_lines(items) -> int | None:
        is_valid = isinstance(items, list) and all(
            isinstance(x, dict | None) for x in items
        )
        return len(items) if is_valid else None

    payloads = [
        rng.choice([generate_value(3), [generate_value(2), generate_value(2)]])
        for _ in range(2000)
    ]
    expected = [(n, count_lines(items), 7.0) for n, items in enumerate(payloads)]
    parsed_df = parse_message_rows(
        spark, [message(n, items=items, total=7) for n, items in enumerate(payloads)]
    )
    silver_rows = [
        stored(items=json.dumps(items), subtotal=n, total=7)
        for n, items in enumerate(payloads)
    ]
    for df, key in [
        (tickets.with_numeric_amounts(parsed_df), "msg_offset"),
        (table(spark, "silver_tickets", silver_rows), "subtotal"),
    ]:
        assert (
            to_sorted_tuples(df.select(key, tickets.line_count(df), "total"))
            == expected
        )


_TEXTS = st.none() | st.text(max_size=8)
_LINES = st.none() | st.dictionaries(st.sampled_from(LINE_FIELDS), st.text(max_size=8))
_ROWS = st.fixed_dictionaries(
    {
        "supermarket": _TEXTS,
        "location": _TEXTS,
        "items": st.none() | st.lists(_LINES, max_size=3).map(json.dumps),
        "total": st.none() | st.floats(allow_nan=False, allow_infinity=False),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(_ROWS, min_size=10, max_size=20))
def test_tickets_round_trip_through_messages(spark, rows):
    silver = table(spark, "silver_tickets", rows)
    round_trip_df = tickets.to_silver(
        tickets.parse_messages(tickets.to_messages(silver))
    )
    assert_same_rows(
        tickets.decode_silver(round_trip_df).collect(),
        tickets.decode_silver(silver).collect(),
    )


def test_message_key_accepts_string_column_or_none(spark):
    silver = table(spark, "silver_tickets", [stored()])
    keys = [
        tickets.to_messages(silver, key).first()[0] for key in ("k", col("date"), None)
    ]
    assert keys == ["k", "2024-03-08", None]
