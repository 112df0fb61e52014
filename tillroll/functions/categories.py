"""Validation of free-text model answers against the allowed categories."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillroll.functions.text import strip_whitespace
from tillroll.schemas import CATEGORIES, FALLBACK_CATEGORY


def is_category(text: Column) -> Column:
    """Return whether the text exactly matches a category, including case, accents and spaces."""
    return text.isin(*CATEGORIES)


def parse_category(answer: Column) -> Column:
    """Return the trimmed answer if it is a valid category, otherwise null."""
    label = strip_whitespace(answer)
    return when(is_category(label), label)


def category_or_fallback(answer: Column) -> Column:
    """Return the parsed category, or the fallback if the answer is invalid. Never null."""
    return coalesce(parse_category(answer), lit(FALLBACK_CATEGORY))
