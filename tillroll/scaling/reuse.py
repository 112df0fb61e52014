"""Checkpointing and caching helpers for reusing a DataFrame. Both tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillroll.folders import get_shared_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    # Without fresh attribute ids, Spark cannot always join a checkpoint back to its source.
    return rows.toDF(*rows.columns).checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
