"""Builders for small test tables. All stores, products, users and files are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import TABLE_SCHEMAS

NOON = datetime(2025, 1, 15, 12)

# Magic bytes are enough because the library never decodes images itself.
JPEG = b"\xff\xd8\xff\xe0"
PNG = b"\x89PNG\r\n\x1a\n"
HEIC = b"\x00\x00\x00\x18ftypheic"
WEBP = b"RIFF\x00\x00\x00\x00WEBP"

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def line(
    name: str | None, price: object = "1", category: str | None = None, **fields
) -> dict:
    """Build a line item for one unit at ``price``."""
    return {
        "name": name,
        "unit_price": price,
        "total_price": price,
        "category": category,
        **fields,
    }


def stored(*lines: dict | None, **fields) -> dict:
    """Build a silver ticket row with the given line items."""
    return {
        "supermarket": "Sol",
        "date": "2024-03-08",
        "items": json.dumps(lines),
        **fields,
    }


def message(
    offset: int, *lines: dict | None, sent_at: datetime = NOON, **fields
) -> dict:
    """Build a ticket message with the given line items."""
    ticket = {"supermarket": "Sol", "date": "2025-01-10", "items": lines, **fields}
    return make_raw_message(offset, json.dumps(ticket).encode(), sent_at)


def make_raw_message(
    offset: int, payload: bytes | None, sent_at: datetime = NOON
) -> dict:
    """Build a message with an arbitrary binary payload."""
    return {
        "msg_offset": offset,
        "sent_at": sent_at,
        "msg_key": "ticket",
        "value": payload,
    }


def upload(
    upload_id: int, content: bytes | None = JPEG, minute: float = 0, **fields
) -> dict:
    """Build a file upload timestamped ``minute`` minutes after ``NOON``."""
    defaults = {
        "user_id": 1,
        "uploaded_at": NOON + timedelta(minutes=minute),
        "filename": "a.jpg",
    }
    return {"upload_id": upload_id, "content": content, **defaults, **fields}


def reply(upload_id: int, text: str | dict | None, minute: float = 0) -> dict:
    """Build an extractor reply timestamped ``minute`` minutes after ``NOON``."""
    text = json.dumps(text) if isinstance(text, dict) else text
    return {
        "upload_id": upload_id,
        "replied_at": NOON + timedelta(minutes=minute),
        "reply": text,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema; missing columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_data_folder(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
