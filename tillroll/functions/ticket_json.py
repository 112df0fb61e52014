"""Parsing and serialization of ticket JSON, including JSON embedded in free-text model replies."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.schemas import list_type

# Spark populates this field when it cannot fully parse a record.
_CORRUPT_RECORD_COLUMN = "_damaged_json"
_LENIENT_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
_STRICT_OPTIONS = {
    **_LENIENT_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Matches a numeric field that would not round-trip through Spark, like 12.30, 1e2 or 0.0005.
_LOSSY_NUMBER_PATTERN = (
    r'"\s*+:\s*+-?+(?=[0-9])'
    r"(?!(?:[0-9]++|(?!0\.000)[0-9]{1,7}+\.(?:0|[0-9]{0,7}[1-9]))[\s,}])"
)
# Group 1 is everything before the next numeric field value, strings included; group 2 is the value.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+-?[0-9]))*+:\s*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)


def preserve_number_literals(text: Column) -> Column:
    """Quote JSON numbers where needed to preserve their formatting when parsed as strings.

    Spark parses numbers as doubles first, turning 12345678.90 into ``1.23456789E7``. Only the few
    records that contain such a number have their numbers quoted.
    """
    quoted = regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    return when(text.rlike(_LOSSY_NUMBER_PATTERN), quoted).otherwise(text)


def parse_object(text: Column, schema: StructType, strict: bool = False) -> Column:
    """Parse a JSON object, allowing partial results. Validate it with :func:`is_well_formed`."""
    parse_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    return from_json(
        text, parse_schema, _STRICT_OPTIONS if strict else _LENIENT_OPTIONS
    )


def is_well_formed(parsed: Column, text: Column, strict: bool = False) -> Column:
    """Return whether ``parsed`` comes from a well-formed JSON object. Never null.

    Spark returns partial results both for type mismatches, which are acceptable, and for
    truncated JSON, which is not. The few corrupt records are reparsed with an empty schema, so
    that only syntax errors can fail the check.
    """
    syntax_check = parse_object(text, StructType(), strict)
    return parsed.isNotNull() & (
        parsed[_CORRUPT_RECORD_COLUMN].isNull()
        | syntax_check[_CORRUPT_RECORD_COLUMN].isNull()
    )


def decode_list(text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON array of objects into an array of structs; null for any other input."""
    # Without the bracket check, Spark would parse a single object as a one-element array.
    starts_with_bracket = ltrim(text, lit(" \t\r\n")).startswith("[")
    return from_json(
        when(text.startswith("[") | starts_with_bracket, text), list_type(fields)
    )


def decode_map(text: Column) -> Column:
    """Parse a flat JSON object into a map of strings; null unless it is a well-formed object."""
    is_valid = parse_object(text, StructType(), strict=True)[
        _CORRUPT_RECORD_COLUMN
    ].isNull()
    return from_json(when(is_valid, text), "map<string,string>")


def encode(value: Column) -> Column:
    """Serialize a struct or array as compact, single-line JSON, omitting null fields."""
    return to_json(value, {"ignoreNullFields": "true"})


def extract_json_object_text(reply: Column) -> Column:
    """Extract the substring from the first ``{`` through the last ``}``; null if there is none."""
    return nullif(regexp_extract(reply, r"(?s)\A[^{]*+(\{.*\})", 1), lit(""))


def wrap_in_object(text: Column, key: str) -> Column:
    """Build ``{key: text}``, which is well-formed only if ``text`` is exactly one JSON value.

    Spark's parser ignores trailing content after a complete value. Inside an object, only ``,``
    or ``}`` may follow the value, and inside a one-element array only ``]``. Text that parses in
    both contexts therefore has no trailing content. Number literals are preserved.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return when(
        is_single_value,
        concat(lit(f'{{"{key}":'), preserve_number_literals(text), lit("}")),
    )


def is_empty_object(text: Column) -> Column:
    """Return whether the text is an empty JSON object."""
    return text.rlike(r"\A\s*+\{\s*+\}\s*+\z")
