"""Generator for a small random dataset in which nearly every value is an edge case.

All data is synthetic, including the malformed JSON and the model replies.
The value pools are kept small so that ties, duplicates and shared keys are common.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import HEIC, JPEG, PNG, WEBP

COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
WIDE_MARK = "\N{FULLWIDTH EXCLAMATION MARK}"
EMOJI = "\N{RED APPLE}"

SUPERMARKETS = [
    *["Mercado Girasol"] * 6,
    *[
        "MERCADO GIRASÓL S.A.",
        "Mercado Girasal",
        "Mercado Girasals",
        "Mercado Girasol s.á.",
    ],
    *["Luna"] * 3,
    *[
        "Lunas",
        "Lúna",
        EMOJI,
        WIDE_MARK,
        "",
        "null",
        " null\n",
        'Dos "líneas"\nmás',
        None,
    ],
]
DATES = [
    *["2024-03-08", "2024-3-8", "2024-03-09", "2024-03-15", "2024-02-29", "2024-04-06"]
    * 2,
    *["2023-03-31", "2023-12-01", "2024-12-31", "2025-01-01", "2025-03-30", "0024-1-1"],
    *[
        "2999-12-31",
        "0000-01-01",
        "2023-02-29",
        "2024-03-08\n",
        " 2024-03-08",
        "2024-03-08T10:00",
    ],
    *["08/03/2024", "8.3.24", "8-3/2024", "31-04-24", "2024-03", "", "null", None],
]
TIMES = [
    *["10:00:00"] * 5,
    "9:05",
    "23:59:59",
    "24:00",
    "7:05 PM",
    "10:00\n",
    "",
    "null",
    None,
]
LOCATIONS = [*["Villa Alta"] * 4, "Villa Baja", "", "null", None]
PRODUCT_NAMES = [
    *["PAN BARRA", "LECHE ENTERA 1L", "LECHE SEMI 1L", "MANZANA", "AGUA 0,0%"] * 3,
    *[
        "leche  entera\xa01l",
        "LECHE ENTERA 2L",
        "LECHE ENTERRA 1L",
        "LECHE",
        "Pan_x",
        "PAN a|b",
    ],
    *[
        "CAFÉ MOLIDO",
        f"CAFE{COMBINING_ACUTE} MOLIDO",
        EMOJI,
        WIDE_MARK,
        " ",
        "",
        "null",
        None,
    ],
    "LECHE con muchas palabras que no caben en una sola línea del papel",
    "LECHE con muchas palabras que no caben",
]
AMOUNTS = [
    *["1", "1.00", "0.9", "2.5", "5", "0.2", "1.01", "1.02"] * 3,
    *[
        "0",
        "-1",
        " 2.5 ",
        "+.5e1",
        "5.",
        "1.00005",
        "0.00004",
        "250",
        "1e14",
        "9999999999.99",
    ],
    *[
        "2,99",
        "1.234,56 €",
        "EUR 3.10",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "2\n",
        "",
        "null",
        None,
    ],
]
TOTALS = [
    *[1.0, 2.5, 10.0, 0.1, 0.2] * 3,
    *[0.0, -2.5, 1.00005, 1e14, float("nan"), float("inf"), float("-inf"), None],
]
LABELS = ["Fruta", "Lácteos", "Bebé", "Bebida", "Otros"] * 2
LABELS += ["fruta", "Lacteos", "", "null", None]
CATEGORY_REPLIES = [
    *LABELS,
    " Fruta\n",
    "\xa0Bebé\N{EM SPACE}",
    f"Bebe{COMBINING_ACUTE}",
    '"Fruta"',
    "Fruta.",
]
INVALID_LISTS = [
    None,
    "null",
    "",
    3,
    {"name": "PAN BARRA"},
    [1],
    [{"name": "PAN BARRA"}, "x"],
    [[]],
]
INVALID_TICKETS = [
    "",
    "junk",
    "null",
    "42",
    "[]",
    '[{"total": 1}]',
    "{}",
    " { } ",
    '{"other": 1}',
]
FILE_CONTENTS = [
    JPEG,
    JPEG + b"2",
    PNG,
    HEIC,
    WEBP,
    JPEG[:2],
    b"RIFF",
    b"%PDF-1.4",
    b"",
    None,
]
FILENAMES = [
    *["a.jpg"] * 6,
    "b.JPEG",
    "c.Png",
    "d.HEIC",
    "e.pdf",
    "f.jpg.tmp",
    "jpg",
    "g.jpg\n",
]
METADATA_VALUES = [
    None,
    "{}",
    '{"channel": "web", "a": null}',
    '{"user_id": "x", "é": true}',
    "[{}]",
    "",
]
METADATA_VALUES += ['{"channel": 1}', '{"channel": "web", "cut": "of']
DELAYS_SECONDS = [0, 0.0005, 1.5, 2.25, 299.999, 300, 300.000001, 7200, -1]
# The second timestamp is 30 minutes before the spring DST transition in Spain.
BASE_TIMESTAMPS = [datetime(2024, 12, 31, 22), datetime(2025, 3, 30, 1, 30)]


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    """Generate rows for every table, with about ``size`` rows in each large table."""
    factory = _EdgeCaseRowFactory(seed)
    uploads = [factory.upload(upload_id) for upload_id in range(-6, 3 * size, 3)]
    tables = {
        "silver_tickets": factory.with_repeats([factory.silver() for _ in range(size)])
        + [{}, {}],
        "ticket_messages": factory.messages(size),
        "receipt_uploads": uploads[2:],
        "extractor_replies": factory.with_repeats(
            list(map(factory.reply, uploads[: -size // 10]))
        ),
        "category_replies": factory.with_repeats(
            list(map(factory.call, range(size // 4)))
        ),
        "category_rules": list(map(factory.rule, range(16))),
        "product_labels": list(map(factory.label, range(30))),
    }
    for rows in tables.values():
        factory.shuffle(rows)
    return tables | {
        "bank_movements": factory.with_repeats(list(map(factory.movement, range(size))))
    }


class _EdgeCaseRowFactory(Random):
    def with_repeats(self, rows: list) -> list:
        return rows + self.choices(rows[:10], k=len(rows) // 8)

    def moment(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS) + timedelta(minutes=10 * self.randrange(60))

    def amount(self, quoted: bool) -> object:
        return self.choice(
            AMOUNTS if quoted or self.random() < 0.6 else [1, 2.5, 0.9, -1.0]
        )

    def sparse(self, fields: dict) -> dict:
        return {key: value for key, value in fields.items() if self.random() < 0.95}

    def entries(self, make_entry, count_limit: int) -> object:
        if self.random() < 0.1:
            return self.choice(INVALID_LISTS)
        count = self.randrange(count_limit)
        return [
            self.sparse(make_entry()) if self.random() < 0.97 else None
            for _ in range(count)
        ]

    def ticket(self, quoted: bool = False) -> dict:
        def make_line_item() -> dict:
            amount_keys = (
                "quantity",
                "unit_price",
                "total_price",
                "discount",
                "original_price",
            )
            text_fields = {
                "name": self.choice(PRODUCT_NAMES),
                "category": self.choice(LABELS),
                "Name": "x",
            }
            return {**text_fields, **{key: self.amount(quoted) for key in amount_keys}}

        def make_tax() -> dict:
            name = self.choice(["IVA 10%", "i.v.a. 10%", "", "null", None])
            return {"name": name, "amount": self.amount(quoted)}

        return self.sparse(
            {
                "supermarket": self.choice(SUPERMARKETS),
                "date": self.choice(DATES),
                "till": self.choice([{"total": 9, "items": [{}]}, True, [1]]),
                "time": self.choice(TIMES),
                "location": self.choice(LOCATIONS),
                "items": self.entries(make_line_item, 9),
                "subtotal": self.amount(quoted),
                "taxes": self.entries(make_tax, 3),
                "total": self.amount(quoted),
                "payment_method": self.choice(
                    ["Tarjeta", "TARJETA\xa0", "Efectivo", "NULL", None]
                ),
                "currency": self.choice(["EUR", "€", "eur", "null", None]),
            }
        )

    def maybe_cut(self, text: str) -> str:
        return text[: self.randrange(len(text))] if self.random() < 0.1 else text

    def silver(self) -> dict:
        row = self.ticket(quoted=True)
        for column in ("items", "taxes"):
            if column in row:
                row[column] = self.choice(["", "", " \n"]) + self.maybe_cut(
                    json.dumps(row[column])
                )
        return {**row, "subtotal": self.choice(TOTALS), "total": self.choice(TOTALS)}

    def messages(self, size: int) -> list[dict]:
        texts = [self.maybe_cut(json.dumps(self.ticket())) for _ in range(size)]
        payloads = self.with_repeats(
            [text.encode() for text in texts + INVALID_TICKETS * 2]
        )
        payloads += [None, None, b"\xff\xfe"]
        self.shuffle(payloads)
        offsets = sorted(self.sample(range(-5, 5_000_000), len(payloads)))
        return [
            {
                "msg_offset": offset,
                "sent_at": self.moment(),
                "msg_key": "ticket",
                "value": payload,
            }
            for offset, payload in zip(offsets, payloads)
        ]

    def upload(self, upload_id: int) -> dict:
        return {
            "upload_id": upload_id,
            "user_id": self.choice([1, 1, 1, 2, 3, 2**40, None]),
            "uploaded_at": self.moment(),
            "filename": self.choice(FILENAMES),
            "content": (
                self.choice(FILE_CONTENTS)
                if self.random() < 0.3
                else JPEG + self.randbytes(1)
            ),
            "meta": self.choice(METADATA_VALUES),
        }

    def reply(self, upload: dict) -> dict:
        body = self.maybe_cut(json.dumps(self.ticket(), indent=self.choice([None, 1])))
        parseable = [body, f"```json\n{body}\n```", f"Aquí está: [{body}]."]
        malformed = [
            f"{body} {body}",
            f"{body},{body}",
            f"{body}]}}",
            f'{body},"x":{{}}',
            body + "}",
        ]
        malformed += [
            "{'a': 1}",
            '{"a": 1,}',
            '{"a": NaN}',
            '{"a": "\n"}',
            "{ }",
            "} {",
            "",
            None,
        ]
        text = self.choice(parseable if self.random() < 0.8 else malformed)
        return {
            "upload_id": upload["upload_id"],
            "replied_at": upload["uploaded_at"]
            + timedelta(seconds=self.choice(DELAYS_SECONDS)),
            "reply": text,
            "failure": "timed out" if text is None else None,
        }

    def call(self, call_id: int) -> dict:
        fields = {
            "product_name": self.choice(PRODUCT_NAMES),
            "reply": self.choice(CATEGORY_REPLIES),
        }
        return {"call_id": call_id, "replied_at": self.moment(), **fields}

    def rule(self, rule_id: int) -> dict:
        keywords = [
            "leche",
            "LECHE E",
            "pan_",
            "0,0%",
            "É",
            "1l",
            ".",
            "(",
            EMOJI,
            "",
            None,
        ]
        return {
            "rule_id": rule_id,
            "keyword": self.choice(keywords),
            "category": self.choice(CATEGORY_REPLIES),
            "priority": self.choice([-1, 5, 5, 2**31 - 1, None]),
        }

    def label(self, label_id: int) -> dict:
        fields = {
            "product_name": self.choice(PRODUCT_NAMES),
            "category": self.choice(CATEGORY_REPLIES),
        }
        return {"label_id": label_id, "labelled_at": self.moment(), **fields}

    def movement(self, movement_id: int) -> dict:
        booking_dates = [date(2024, 3, 7) + timedelta(days=lag) for lag in range(8)]
        return {
            "movement_id": movement_id,
            "user_id": self.choice([1, 1, 1, 2, 3, 4, None]),
            "booked_on": self.choice(
                [*booking_dates, date(2024, 3, 1), date(2025, 1, 2), None]
            ),
            "amount": self.choice([*TOTALS, 1.0, 1.0, 0.9, 2.5000000000000004]),
            "sector": self.choice(["supermercado", "SUPERMERCADO", "transporte", None]),
        }
