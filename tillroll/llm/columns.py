"""Helpers for adding result columns to a corpus, regardless of its other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from tillroll.functions.evaluation import evaluate_once
from tillroll.llm.shuffles import freeing_shuffles
from tillroll.scaling.joins import Lookup, unique_column_name


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name), lit("")))


def text_digest() -> Column:
    """Return a 128-bit digest of ``text``, treating null as an empty string.

    Cross-document operations key on this digest instead of the id, so duplicates are processed
    once and ids may be null or non-unique.
    """
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def make_struct(**fields: Column) -> Column:
    """Build a struct column from named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    name = unique_column_name("_fields", df)
    nested = df.withColumn(name, evaluate_once(struct))
    return (
        nested.drop(*nested.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def join_lookup(df: DataFrame, key: Column, table: DataFrame) -> tuple[DataFrame, str]:
    """Left join a lookup table, matching ``key`` to its first column, which must be unique.

    Returns ``df`` with a struct of the table's other columns (null for unmatched rows), and the
    name of that struct column. ``df`` is not shuffled if the table's measured size is small.
    """
    key_name = unique_column_name("_key", df)
    match_col = unique_column_name("_match", df)
    table_key, *value_cols = table.columns
    with freeing_shuffles(df.sparkSession):
        lookup = Lookup(
            table.select(table_key, F.struct(*value_cols)).toDF(key_name, match_col),
            key_name,
        )
    return lookup.join(df.withColumn(key_name, key)).drop(key_name), match_col
