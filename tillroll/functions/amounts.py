"""Strict numeric parsing and exact arithmetic for amounts.

Monetary amounts are summed as decimals, so totals do not depend on row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, translate, try_divide, when

MONEY_TYPE = "decimal(18,4)"

# A decimal literal. Spark's casts also accept "NaN", "1d" or "0x1p3", which are not valid amounts.
_DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMERAL = rf"{_DECIMAL_PATTERN} *+\z"
_NUMERAL = rf"{_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]++)? *+\z"


def number(text: Column) -> Column:
    """Parse a numeric string as a double; null for anything else, such as ``2,99`` or ``null``."""
    return when(text.rlike(_NUMERAL), text.try_cast("double"))


def money(text: Column) -> Column:
    """Parse a string as a decimal amount; null unless it is numeric with magnitude below 1e14."""
    # A decimal cast expands extreme exponents digit by digit, so range-check them as doubles first.
    magnitude = F.abs(number(text))
    decimal_value = text.try_cast(MONEY_TYPE)
    return (
        when(text.rlike(_PLAIN_NUMERAL), decimal_value)
        .when(magnitude < 1e-5, lit(0).cast(MONEY_TYPE))
        .when(magnitude < 1e15, decimal_value)
    )


def stored_money(amount: Column) -> Column:
    """Cast a stored double to a decimal amount; null for NaN, infinities and magnitudes >= 1e14."""
    return amount.try_cast(MONEY_TYPE)


def lenient_number(text: Column) -> Column:
    """Like :func:`number`, but also accepts euro markers and decimal commas: ``1.234,56 €``."""
    stripped = replace(translate(text, " €", ""), lit("EUR"))
    return number(
        when(stripped.contains(","), translate(stripped, ",.", ".")).otherwise(stripped)
    )


def sum_or_zero(amount: Column) -> Column:
    """Sum the amounts in a group, returning 0 if all are null."""
    return coalesce(F.sum(amount), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
