"""Table-driven tests for column expressions. The malformed inputs are synthetic."""

import re
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import HEIC, JPEG, PNG, WEBP
from tillroll.functions import (
    amounts,
    categories,
    dates,
    display,
    images,
    text,
    ticket_json,
)
from tillroll.schemas import LINE_FIELDS, TAX_FIELDS, ticket_type


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        results = [
            row[0] for row in input_df.select(column_fn(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_number_parses_only_decimal_literals(check):
    invalid = [
        "null",
        "2,99",
        "2.99 €",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "2\n",
        ".",
        "",
        None,
    ]
    valid = {" 2.5 ": 2.5, "-3": -3.0, "+.5": 0.5, "5.": 5.0, "1.5E2": 150.0}
    check(amounts.number, {**valid, **dict.fromkeys(invalid)})


def test_money_rounds_half_up_to_four_decimal_places(check):
    cases = {
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "1e-999": Decimal(0),
    }
    check(
        amounts.money,
        {**cases, "1e14": None, "1e999": None, "1e-999999999": 0, "٣": None},
    )
    double_cases = {
        1.00005: Decimal("1.0001"),
        1e14: None,
        float("inf"): None,
        float("nan"): None,
    }
    check(amounts.stored_money, double_cases, "double")


def test_numeric_parsing_handles_extreme_exponents(check):
    check(amounts.number, {"1e-1000": 0.0, "0e99999999999": 0.0, "25e-0000001": 2.5})
    check(
        amounts.money,
        {"0e50": 0, "1e-99999999999": 0, "1e1000": None, "5e-5": Decimal("0.0001")},
    )


def test_lenient_number_parsing(check):
    valid = {"1.234,56": 1234.56, "2,99€": 2.99, "EUR 3.10": 3.1, "1 000": 1000.0}
    check(amounts.lenient_number, {**valid, "1,2,3": None, "€": None})


def test_strict_date_parsing(check):
    invalid = [
        "2024-02-30",
        "2024-03-08T10:00",
        " 2024-03-08",
        "08/03/2024",
        "0000-01-01",
        "2024",
    ]
    valid = {
        "2024-3-8": date(2024, 3, 8),
        "2024-02-29": date(2024, 2, 29),
        "9999-12-31": date.max,
    }
    check(dates.valid_date, {**valid, **dict.fromkeys([*invalid, "null", None])})
    check(
        dates.printed_month,
        {"2024-3-8": "2024-03", "0024-1-1": "0024-01", "2024-13-1": None},
    )


def test_lenient_date_parsing(check):
    valid = [
        " 2024-3-8 ",
        "2024-03-08T10:00",
        "2024-03-08 10h",
        "08/03/2024",
        "8.3.24",
        "8-3-2024",
    ]
    invalid = ["8-3/2024", "31/04/24", "8/3/024", "2024-03-08x", "2024/03/08"]
    check(
        dates.lenient_date,
        {**dict.fromkeys(valid, date(2024, 3, 8)), **dict.fromkeys(invalid)},
    )


def test_hour_parsing(check):
    invalid = ["24:00", "7:05 PM", "10:60", "10:5", "10h05", None]
    check(
        dates.hour_of, {"0:00": 0, "09:05": 9, "23:59:59": 23, **dict.fromkeys(invalid)}
    )


def test_timestamps_round_trip_across_session_timezone_dst_transitions(check):
    timestamps = [
        datetime(2025, 3, 30, 2, 30, 0, 1),
        datetime(2024, 10, 27, 2, 30),
        datetime(1, 1, 2),
    ]
    check(
        lambda col: dates.timestamp_to_utc_ntz(dates.utc_ntz_to_timestamp(col)),
        {ts: ts for ts in timestamps},
        "timestamp_ntz",
    )


def test_replies_must_match_a_category_exactly(check):
    invalid = ["fruta", "Lacteos", '"Fruta"', "Fruta.", "", None]
    invalid += ["Bebe\N{COMBINING ACUTE ACCENT}", "\N{ZERO WIDTH SPACE}Fruta"]
    valid = {"Fruta\n": "Fruta", "\xa0Bebé\N{IDEOGRAPHIC SPACE}": "Bebé"}
    check(categories.category_or_fallback, {**valid, **dict.fromkeys(invalid, "Otros")})


def test_match_keys_agree_with_unicode_decomposition_for_every_character(check):
    all_chars = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000
    )
    expected = re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", all_chars).lower())
    check(text.match_key, {all_chars: expected, "Café Nº 1": "cafen1"})


def test_detects_image_format_from_magic_bytes(check):
    known = {
        JPEG: "JPEG",
        PNG: "PNG",
        HEIC: "HEIC",
        b"1234ftypmif1": "HEIC",
        WEBP: "WEBP",
    }
    unknown = [JPEG[:2], b"RIFF1234WAVE", b"%PDF-1.4", b"plain text", b"", None]
    check(images.image_format, {**known, **dict.fromkeys(unknown)}, "binary")


def test_infers_image_format_from_file_extension(check):
    known = {"a.JPG": "JPEG", "a.pdf.Jpeg": "JPEG", ".png": "PNG", "a.HEIC": "HEIC"}
    unknown = ["a.pdf", "a.webp", "a.jpg.tmp", "jpg", "a.jpg\n"]
    check(images.announced_format, {**known, **dict.fromkeys(unknown)})


def test_formats_items_and_taxes_for_display(check):
    malformed_cases = dict.fromkeys(
        [None, "[null]", '[{"name"', '{"name":"Pan"}'], "Error al parsear"
    )
    item_cases = {
        '[{"name":"Pan"},{}]': "- Pan (x1): N/A - N/A\n- N/A (x1): N/A - N/A",
        '[{"name":"%s","quantity":"2","total_price":"1,5","category":"null"}]': (
            "- %s (x2): 1,5 - null"
        ),
    }
    check(
        lambda json_col: display.format_items(
            ticket_json.decode_list(json_col, LINE_FIELDS)
        ),
        {**item_cases, "[]": "", **malformed_cases},
    )
    check(
        lambda json_col: display.format_taxes(
            ticket_json.decode_list(json_col, TAX_FIELDS)
        ),
        {
            '[{"name":"IVA","amount":"1.60"}]': "- IVA: 1.60",
            "[{}]": "- N/A: N/A",
            **malformed_cases,
        },
    )


def test_truncated_json_lists_and_maps_decode_to_null(check):
    json_object = '{"name": "A\\n", "quantity": 1.5, "x": null, "y": true}'
    json_array = f"[{json_object}, null, {json_object}]"
    check(
        ticket_json.decode_map,
        dict.fromkeys(json_object[:end] for end in range(len(json_object))),
    )
    check(
        lambda json_col: ticket_json.decode_list(json_col, LINE_FIELDS),
        dict.fromkeys(json_array[:end] for end in range(len(json_array))),
    )


@pytest.mark.parametrize("path", ["shop", "items.price", "total.amount"])
def test_unknown_ticket_fields_are_rejected(path):
    with pytest.raises(ValueError, match="no field"):
        ticket_type([path])
