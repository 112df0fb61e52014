"""Text cleaning and normalization for matching."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    lower,
    regexp_replace,
    split,
    translate,
    when,
)

# The string that extractors emit for a field they could not read.
NULL_PLACEHOLDER = "null"

# Unicode whitespace: six control characters plus the separators, the last of which is U+3000.
WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    char
    for char in map(chr, range(0x3001))
    if unicodedata.category(char).startswith("Z")
)


def _build_base_letter_map() -> dict[str, str]:
    """Map each character whose NFD form starts with an ASCII letter to that letter, lowercased."""
    angstrom_sign = 0x212B
    characters = map(chr, range(angstrom_sign + 1))
    base_chars = {char: unicodedata.normalize("NFD", char)[0] for char in characters}
    return {
        char: base.lower()
        for char, base in base_chars.items()
        if base in string.ascii_letters
    }


_BASE_LETTER_MAP = _build_base_letter_map()


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing whitespace, including line breaks and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def nullify_missing(text: Column) -> Column:
    """Replace empty strings and the null placeholder with null."""
    return when(~text.isin("", NULL_PLACEHOLDER), text)


def words(text: Column) -> Column:
    """Split text on whitespace into lowercase words, preserving order."""
    return array_remove(split(lower(text), r"\p{IsWhite_Space}+"), "")


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase Latin letters and strip their accents, whether precomposed or combining."""
    normalized = translate(
        text, "".join(_BASE_LETTER_MAP), "".join(_BASE_LETTER_MAP.values())
    )
    return regexp_replace(normalized, r"\p{M}+", "")


def match_key(name: Column) -> Column:
    """Normalize a name to lowercase ASCII letters and digits so that its variants match."""
    return regexp_replace(fold_case_and_accents(name), "[^a-z0-9]+", "")


def strip_legal_suffix(name: Column) -> Column:
    """Remove one trailing ``S.A.`` or ``S.L.`` from a company name."""
    return regexp_replace(name, r"(?i) s\.[al]\.\z", "")
