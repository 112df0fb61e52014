"""Exact medians from value counts.

Equal values are counted before the shuffle, so each key needs one row per distinct value regardless
of its row count. These rows are sorted on disk rather than collected in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright

from tillroll.scaling.joins import Lookup


def with_median_markers(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Flag each key's median rows in a table with one ``count`` per key and value.

    Adds ``observations`` (the key's total count), ``smaller`` (the count of smaller values),
    ``is_lower_middle`` and ``is_upper_middle``. Each flag is true on one row per key.
    """
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_count = F.sum("count").over(
        value_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = value_counts.withColumns(
        {
            "observations": F.sum("count").over(full_window),
            "smaller": cumulative_count - col("count"),
        }
    )
    return ranked_df.withColumns(
        {
            "is_lower_middle": _contains_rank(_lower_median_rank()),
            "is_upper_middle": _contains_rank(shiftright("observations", 1) + 1),
        }
    )


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the lower median and ``observations`` count of non-null ``value_col`` per key.

    Suits low-cardinality values, such as prices. Otherwise use :func:`banded_lower_medians`.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count(value_col).alias("count"))
    medians = with_median_markers(value_counts, keys, value_col).filter(
        "is_lower_middle"
    )
    return medians.select(*keys, value_col, "observations")


def banded_lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, band: Column
) -> DataFrame:
    """Return the lower median per non-null key of a high-cardinality column, such as a duration.

    ``band`` must bucket the values while preserving their order. One pass finds the band that
    contains the median, and a second sorts only the values in that band.
    """
    banded_df = df.dropna(subset=value_col).select(
        *keys, value_col, band.alias("_band")
    )
    median_bands = (
        with_median_markers(banded_df.groupBy(*keys, "_band").count(), keys, "_band")
        .filter("is_lower_middle")
        .select(*keys, "_band", (_lower_median_rank() - col("smaller")).alias("_rank"))
    )
    candidates = Lookup(median_bands, *keys, "_band").join(banded_df, "inner")
    value_counts = with_median_markers(
        candidates.groupBy(*keys, "_rank", value_col).count(), keys, value_col
    )
    return value_counts.filter(_contains_rank(col("_rank"))).select(*keys, value_col)


def _lower_median_rank() -> Column:
    return shiftright(col("observations") + 1, 1)


def _contains_rank(rank: Column) -> Column:
    return (rank - col("smaller")).between(1, col("count"))
