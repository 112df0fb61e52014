"""Ticket and table schemas, and the product categories."""

from collections.abc import Sequence

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Ticket JSON keys: at the top level, in each entry of `items` and in each entry of `taxes`.
TICKET_FIELDS = (
    "supermarket",
    "date",
    "time",
    "location",
    "items",
    "subtotal",
    "taxes",
    "total",
    "payment_method",
    "currency",
)
LINE_FIELDS = (
    "name",
    "quantity",
    "unit_price",
    "total_price",
    "discount",
    "original_price",
    "category",
)
TAX_FIELDS = ("name", "amount")
LIST_FIELDS = {"items": LINE_FIELDS, "taxes": TAX_FIELDS}
AMOUNT_FIELDS = ("subtotal", "total")

# The allowed product categories, and the fallback for products that match no other.
CATEGORIES = (
    "Comida",
    "Bebida",
    "Lácteos",
    "Carne",
    "Pescado",
    "Fruta",
    "Verdura",
    "Panadería",
    "Congelados",
    "Limpieza",
    "Higiene",
    "Mascotas",
    "Bebé",
    "Otros",
)
FALLBACK_CATEGORY = "Otros"

_TICKET_COLUMNS = (
    "supermarket string, date string, time string, location string, items {items}, "
    "subtotal double, taxes {taxes}, total double, payment_method string, currency string"
)
# Silver stores arrays as JSON strings. The nested schema is for frequently queried copies.
SILVER_SCHEMA = _TICKET_COLUMNS.format(items="string", taxes="string")
NESTED_SILVER_SCHEMA = _TICKET_COLUMNS.format_map(
    {
        column: "array<struct<"
        + ", ".join(f"{field} string" for field in fields)
        + ">>"
        for column, fields in LIST_FIELDS.items()
    }
)
GOLD_SCHEMA = (
    "supermarket string, category string, total_spent double, num_items bigint"
)
MESSAGE_SCHEMA = (
    "msg_offset bigint, sent_at timestamp_ntz, msg_key string, value binary"
)
UPLOAD_SCHEMA = (
    "upload_id bigint, user_id bigint, uploaded_at timestamp_ntz, "
    "filename string, content binary, meta string"
)
EXTRACTOR_REPLY_SCHEMA = (
    "upload_id bigint, replied_at timestamp_ntz, reply string, failure string"
)
CATEGORY_REPLY_SCHEMA = (
    "call_id bigint, replied_at timestamp_ntz, product_name string, reply string"
)
CATEGORY_RULE_SCHEMA = "rule_id bigint, keyword string, category string, priority int"
PRODUCT_LABEL_SCHEMA = (
    "label_id bigint, labelled_at timestamp_ntz, product_name string, category string"
)
BANK_MOVEMENT_SCHEMA = (
    "movement_id bigint, user_id bigint, booked_on date, amount double, "
    "merchant string, sector string"
)


def list_type(fields: Sequence[str]) -> ArrayType:
    """Build an array-of-structs type whose fields are all strings."""
    return ArrayType(StructType([StructField(field, StringType()) for field in fields]))


def ticket_type(paths: Sequence[str] = ()) -> StructType:
    """Build the ticket schema pruned to ``paths``, such as ``total`` or ``items.name``.

    With no paths, return the full schema. The JSON parser skips fields outside the schema, and
    parsing is the main cost of most jobs, so each job requests only the fields it reads.
    """
    subfields_by_field: dict[str, list[str]] = {}
    for path in paths or TICKET_FIELDS:
        field, _, subfield = path.partition(".")
        valid_subfields = LIST_FIELDS.get(field, ())
        if field not in TICKET_FIELDS or (subfield and subfield not in valid_subfields):
            raise ValueError(f"a ticket has no field {path!r}")
        subfields_by_field.setdefault(field, []).extend(
            [subfield] if subfield else valid_subfields
        )
    return StructType(
        [
            StructField(field, list_type(subfields) if subfields else StringType())
            for field, subfields in subfields_by_field.items()
        ]
    )
