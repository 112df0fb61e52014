"""Helpers that prevent Catalyst from duplicating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator, to be aliased in a ``select`` or ``withColumn``.

    Predicate pushdown inlines a column's expression into every filter on that column, which
    would parse the same JSON several times. Catalyst does not push these filters through a
    generator.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter where or how often it is used."""
    return transform(array(value), lambda x: body(x))[0]
