"""Check reports on a small set of synthetic tickets against hand-calculated results."""

import json
from datetime import date

import pytest

from tests.builders import (
    JPEG,
    line,
    message,
    reply,
    stored,
    to_sorted_tuples,
    upload,
    write_data_folder,
)
from tillroll import plans

PLANS = plans.catalog()


def movement(movement_id: int, day: int | None, amount: float, sector: str) -> dict:
    booked_on = day and date(2024, 2, day)
    return dict(
        movement_id=movement_id,
        user_id=1,
        booked_on=booked_on,
        amount=amount,
        sector=sector,
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    bread = line("Pan", "1.00", "Panadería")
    pears = line("Pera", "2.50", "Fruta")
    days = ["2024-01-30", "2024-01-31", "2024-02-10", "2024-01-30"]
    return write_data_folder(
        tmp_path_factory.mktemp("worked"),
        silver_tickets=[
            stored(bread, pears, date="2024-01-05", total=3.5, currency="EUR"),
            stored(
                pears,
                line(None, "0.50", "Fruta"),
                date="2024-2-5",
                total=3.0,
                currency="USD",
            ),
            stored(
                line("Pan", "2,99", "Panadería"), supermarket="Luna", date="05/02/2024"
            ),
        ],
        ticket_messages=[
            message(1, bread),
            message(2, pears),
            message(3, pears, supermarket=None),
        ],
        receipt_uploads=[upload(n, JPEG + bytes([n % 3])) for n in range(4)],
        extractor_replies=[
            reply(n, {"supermarket": "Sol", "date": day, "total": 4, "items": [bread]})
            for n, day in enumerate(days)
        ],
        bank_movements=[
            movement(1, 2, 4.0, "ocio"),
            movement(1, 2, 4.0, "ocio"),
            movement(2, 14, 4.0, "supermercado"),
            movement(3, 15, 4.0, "transporte"),
            movement(4, None, 4.0, "supermercado"),
        ],
    )


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "tickets_per_month",
            "position month tickets",
            [(1, "2024-01", 1), (2, "2024-02", 1)],
        ),
        (
            "spend_by_supermarket",
            "supermarket tickets total_spent other_currency_spent",
            [("Luna", 1, 0.0, 0.0), ("Sol", 2, 6.5, 3.0)],
        ),
        (
            "category_share",
            "position category lines share",
            [(1, "Fruta", 3, 0.6), (2, "Panadería", 2, 0.4)],
        ),
        (
            "spend_by_category",
            "category total_spent",
            [("Fruta", 5.5), ("Panadería", 1.0)],
        ),
        ("spend_by_month", "month total_spent", [("2024-01", 3.5), ("2024-02", 3.0)]),
    ],
)
def test_report_matches_expected_rows(spark, folder, name, columns, expected):
    assert to_sorted_tuples(PLANS[name](spark, folder), *columns.split()) == expected
