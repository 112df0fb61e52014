"""Human-readable formatting of line items and taxes."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    exists,
    format_string,
    lit,
    transform,
    when,
)

# Format strings for line items and taxes, and placeholders for missing or unparseable data.
LINE_FORMAT = "- %s (x%s): %s - %s"
TAX_FORMAT = "- %s: %s"
DEFAULT_QUANTITY = "1"
MISSING_VALUE_TEXT = "N/A"
PARSE_ERROR_TEXT = "Error al parsear"

DISPLAY_LINE_FIELDS = ("name", "quantity", "total_price", "category")


def format_items(items: Column) -> Column:
    """Format each item on its own line, such as ``- Pan (x2): 1.80 - Panadería``."""
    return _format_list(
        items,
        lambda item: format_string(
            LINE_FORMAT,
            _fill_null(item["name"]),
            _fill_null(item["quantity"], DEFAULT_QUANTITY),
            _fill_null(item["total_price"]),
            _fill_null(item["category"]),
        ),
    )


def format_taxes(taxes: Column) -> Column:
    """Format each tax on its own line, such as ``- IVA: 1.60``."""
    return _format_list(
        taxes,
        lambda tax: format_string(
            TAX_FORMAT, _fill_null(tax["name"]), _fill_null(tax["amount"])
        ),
    )


def _fill_null(value: Column, default: str = MISSING_VALUE_TEXT) -> Column:
    return coalesce(value, lit(default))


def _format_list(entries: Column, render: Callable[[Column], Column]) -> Column:
    has_no_nulls = ~exists(entries, lambda entry: entry.isNull())
    text = array_join(transform(entries, render), "\n")
    return coalesce(when(has_no_nulls, text), lit(PARSE_ERROR_TEXT))
