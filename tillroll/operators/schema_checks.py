"""Check incoming and served tickets against the documented schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    map_from_arrays,
    map_values,
    posexplode,
    schema_of_variant,
    split,
    struct,
    substring,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
)

from tillroll.functions.amounts import safe_divide
from tillroll.functions.evaluation import evaluate_once
from tillroll.functions.text import NULL_PLACEHOLDER
from tillroll.operators.tickets import entries
from tillroll.schemas import AMOUNT_FIELDS, LINE_FIELDS, TAX_FIELDS, TICKET_FIELDS

# Array element fields that the ticket listing documents as required.
REQUIRED_ENTRY_FIELDS = {
    "items": ("name", "quantity", "unit_price", "total_price", "category"),
    "taxes": TAX_FIELDS,
}
_KNOWN_FIELDS = {"ticket": TICKET_FIELDS, "item": LINE_FIELDS, "tax": TAX_FIELDS}
_JSON_OBJECT_TYPE = "map<string,variant>"


def schema_drift(messages: DataFrame) -> DataFrame:
    """Count each key and JSON type in tickets, lines and taxes, and flag the ``known`` keys."""

    def get_typed_keys(json_object: Column) -> Column:
        typed_key_map = transform_values(
            json_object, lambda key, value: concat(_json_type(value), lit(" "), key)
        )
        return map_values(typed_key_map)

    # Append each message's distinct keys so that one explode counts both occurrences and messages.
    typed_keys = flatten(transform(array_compact("objects"), get_typed_keys))
    exploded_keys = posexplode(concat("seen", array_distinct("seen"))).alias(
        "index", "sighting"
    )
    counts = (
        _objects_by_level(messages)
        .select("msg_offset", "level", typed_keys.alias("seen"))
        .withColumn("length", array_size("seen"))
        .select("msg_offset", "level", "length", exploded_keys)
        .groupBy("level", "sighting")
        .agg(
            count_if(col("index") < col("length")).alias("occurrences"),
            count_if(col("index") >= col("length")).alias("messages"),
            F.min("msg_offset").alias("first_offset"),
        )
    )
    json_type, field = (split("sighting", " ", 2)[part] for part in (0, 1))
    known_paths = [
        f"{level}.{name}" for level, names in _KNOWN_FIELDS.items() for name in names
    ]
    return counts.select(
        "level",
        field.alias("field"),
        json_type.alias("json_type"),
        "occurrences",
        "messages",
        "first_offset",
        concat_ws(".", "level", field).isin(known_paths).alias("known"),
    )


def _objects_by_level(messages: DataFrame) -> DataFrame:
    """Return the JSON ``objects`` per message and ``level``; non-object elements become null."""

    def get_object_array(key: str) -> Column:
        return try_element_at("ticket", lit(key)).try_cast(
            f"array<{_JSON_OBJECT_TYPE}>"
        )

    ticket = try_parse_json(col("value").cast("string")).try_cast(_JSON_OBJECT_TYPE)
    objects = array(
        array("ticket"), get_object_array("items"), get_object_array("taxes")
    )
    levels = map_from_arrays(lit(["ticket", "item", "tax"]), objects)
    tickets = messages.select("msg_offset", evaluate_once(ticket).alias("ticket"))
    return tickets.select("msg_offset", explode(levels).alias("level", "objects"))


def _json_type(value: Column) -> Column:
    type_names = {
        "STR": "string",
        "BOO": "boolean",
        "ARR": "array",
        "OBJ": "object",
        "VOI": "null",
    }
    type_by_prefix = map_from_arrays(
        lit(list(type_names)), lit(list(type_names.values()))
    )
    prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(try_element_at(type_by_prefix, prefix), lit("number"))


def missing_served_fields(silver: DataFrame) -> DataFrame:
    """For each required field, count tickets where it is null and where it is ``"null"``."""
    array_cols = {
        name: entries(silver, name, fields)
        for name, fields in REQUIRED_ENTRY_FIELDS.items()
    }
    null_checks: dict[str, tuple[Column, Column]] = {}
    for field in TICKET_FIELDS:
        is_string = field not in (*AMOUNT_FIELDS, *array_cols)
        null_checks[field] = isnull(field), (
            col(field) == NULL_PLACEHOLDER if is_string else lit(False)
        )
    for name, fields in REQUIRED_ENTRY_FIELDS.items():
        for path in (f"{name}.{field}" for field in fields):
            null_checks[path] = exists(path, isnull), array_contains(
                path, NULL_PLACEHOLDER
            )

    field_counts = (
        struct(
            lit(field).alias("field"),
            count_if(is_null).alias("null_tickets"),
            count_if(is_placeholder).alias("placeholder_tickets"),
        )
        for field, (is_null, is_placeholder) in null_checks.items()
    )
    return (
        silver.withColumns(array_cols)
        .agg(array(*field_counts).alias("fields"), count("*").alias("tickets"))
        .select(inline("fields"), "tickets")
        .withColumn("null_share", safe_divide(col("null_tickets"), col("tickets")))
        .drop("tickets")
    )
