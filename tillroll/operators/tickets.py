"""Conversions between the three ticket representations, and line item extraction.

* A *message* holds ticket JSON in ``value``.
* A *parsed* ticket has a column per field, with ``items`` and ``taxes`` as arrays of structs.
* A *silver* ticket has numeric amounts, with ``items`` and ``taxes`` as JSON strings.

All transformations are narrow (no shuffle) and support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DecimalType

from tillroll.functions import ticket_json
from tillroll.functions.amounts import money, number
from tillroll.functions.dates import valid_date
from tillroll.functions.evaluation import evaluate_once
from tillroll.schemas import (
    AMOUNT_FIELDS,
    LINE_FIELDS,
    LIST_FIELDS,
    TICKET_FIELDS,
    ticket_type,
)

# The key that consumers of the topic expect on every message.
MESSAGE_KEY = "ticket"


def parse_messages(messages: DataFrame, *paths: str) -> DataFrame:
    """Add the ticket fields in ``paths`` (all ten by default), parsing leaf values as strings.

    No message is dropped: a value that is not a JSON object yields null fields. ``is_object``
    distinguishes that case from a valid object that is missing the requested fields.
    """
    json_text = ticket_json.preserve_number_literals(col("value").cast("string"))
    schema = ticket_type(paths)
    parsed = col("_salvaged")
    fields = {field: when(col("is_object"), parsed[field]) for field in schema.names}
    return (
        messages.withColumn(
            "_salvaged", evaluate_once(ticket_json.parse_object(json_text, schema))
        )
        .withColumn("is_object", ticket_json.is_well_formed(parsed, json_text))
        .withColumns(fields)
        .drop("_salvaged")
    )


def with_numeric_amounts(tickets: DataFrame) -> DataFrame:
    """Convert ``subtotal`` and ``total`` of parsed tickets to doubles, or null if non-numeric."""
    amount_fields = [field for field in AMOUNT_FIELDS if field in tickets.columns]
    return tickets.withColumns({field: number(col(field)) for field in amount_fields})


def to_silver(tickets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert parsed tickets to silver rows, with the ``keep`` columns first."""
    json_columns = {field: ticket_json.encode(col(field)) for field in LIST_FIELDS}
    return (
        with_numeric_amounts(tickets)
        .withColumns(json_columns)
        .select(*keep, *TICKET_FIELDS)
    )


def messages_to_silver(messages: DataFrame) -> DataFrame:
    """Convert each message to a silver row, keeping its offset and timestamp."""
    return to_silver(parse_messages(messages), keep=("msg_offset", "sent_at"))


def decode_silver(silver: DataFrame) -> DataFrame:
    """Decode silver ``items`` and ``taxes`` into arrays, or null if they are not JSON arrays."""
    return silver.withColumns(
        {
            column: entries(silver, column, fields)
            for column, fields in LIST_FIELDS.items()
        }
    )


def to_messages(
    tickets: DataFrame, key: str | Column | None = MESSAGE_KEY, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize parsed or silver tickets to ``msg_key`` and a single-line JSON ``value``.

    Kafka routes equal keys to the same partition. At high volume, pass a column or ``None`` as
    the key to avoid a hot partition.
    """
    value = ticket_json.encode(struct(*TICKET_FIELDS)).cast("binary")
    return decode_silver(tickets).select(
        *keep, lit(key).cast("string").alias("msg_key"), value.alias("value")
    )


def entries(tickets: DataFrame, column: str, fields: Sequence[str]) -> Column:
    """Return ``items`` or ``taxes`` as an array of structs containing at least ``fields``.

    Accepts both parsed and silver tickets.
    """
    if isinstance(tickets.schema[column].dataType, ArrayType):
        return col(column)
    return ticket_json.decode_list(col(column), fields)


def line_count(tickets: DataFrame) -> Column:
    """Return the size of ``items``, or null if it is not an array."""
    return array_size(entries(tickets, "items", fields=()))


def explode_lines(tickets: DataFrame, *fields: str) -> DataFrame:
    """Explode ``items`` into one row per line item, keeping the other ticket columns.

    Adds a 1-based ``line_no`` and the item's fields, with ``name`` renamed to ``product_name``.
    A null element yields a row with null fields; a ticket without an items array yields no rows.
    """
    fields = fields or LINE_FIELDS
    exploded = posexplode(_lines(tickets, fields)).alias("_index", "_line")
    columns = {_line_column_name(field): col("_line")[field] for field in fields}
    return (
        tickets.select("*", exploded)
        .withColumns({"line_no": col("_index") + 1, **columns})
        .drop("items", "_index", "_line")
    )


def explode_lines_by(tickets: DataFrame, key: str, *fields: str) -> DataFrame:
    """Explode line items, setting ``is_first`` on one row per ticket and ``key`` value.

    Counting the flag gives the number of tickets per key without a ticket ID or a distinct count.
    """
    names = (key, *fields)
    sorted_df = tickets.select(
        evaluate_once(sort_array(_lines(tickets, names))).alias("lines")
    )
    is_duplicate_key = get("lines", col("index") - 1)[key].eqNullSafe(col("line")[key])
    return sorted_df.select("lines", posexplode("lines").alias("index", "line")).select(
        *(col("line")[name].alias(_line_column_name(name)) for name in names),
        ((col("index") == 0) | ~is_duplicate_key).alias("is_first"),
    )


def line_items(messages: DataFrame) -> DataFrame:
    """Extract typed line items from messages, with each ticket's supermarket and validated date."""
    numeric_fields = [
        field for field in LINE_FIELDS if field not in ("name", "category")
    ]
    tickets = parse_messages(messages, "supermarket", "date", "items")
    return explode_lines(
        tickets.withColumn("ticket_date", valid_date(col("date")))
    ).select(
        "msg_offset",
        "line_no",
        "supermarket",
        "ticket_date",
        "product_name",
        "category",
        *(number(col(field)).alias(field) for field in numeric_fields),
    )


def filter_dated_tickets(tickets: DataFrame) -> DataFrame:
    """Keep tickets with a valid receipt date, adding the parsed date as ``day``."""
    return tickets.withColumn("day", valid_date(col("date"))).filter("day IS NOT NULL")


def with_money(df: DataFrame, *columns: str) -> DataFrame:
    """Parse string columns as decimal amounts, evaluating each only once even when reused."""
    for column in columns:
        df = df.withColumn(column, evaluate_once(money(col(column))))
    return df


def priced_lines(tickets: DataFrame, *other_fields: str) -> DataFrame:
    """Return line items with a product name and a positive ``unit_price``, parsed as a decimal."""
    lines = with_money(
        explode_lines(tickets, "name", "unit_price", *other_fields), "unit_price"
    )
    return lines.filter("product_name IS NOT NULL AND unit_price > 0")


def with_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended as the final step of a report."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def _lines(tickets: DataFrame, fields: Sequence[str]) -> Column:
    """Project line items to exactly ``fields``, allowing nested column pruning on Parquet."""
    items_type = tickets.schema["items"].dataType
    if isinstance(items_type, ArrayType) and items_type.elementType.names != list(
        fields
    ):
        return arrays_zip(*(col("items")[field].alias(field) for field in fields))
    return entries(tickets, "items", fields)


def _line_column_name(field: str) -> str:
    return "product_name" if field == "name" else field
