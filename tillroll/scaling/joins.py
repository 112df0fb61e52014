"""Lookup joins against a table with few rows per key, for any table size or key skew."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillroll.scaling.reuse import materialize
from tillroll.settings import BROADCAST_BYTES, get_shuffle_partitions

# Keys are counted in this many hash buckets, which bounds the data collected to detect hot keys.
_KEY_BUCKETS = 1 << 14
_ROW_OVERHEAD_BYTES = 16


def measure_size_bytes(table: DataFrame) -> int:
    """Return a table's uncompressed size, measured from its rows rather than plan statistics."""
    row_bytes = (
        octet_length(struct(*table.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


class Lookup:
    """A lookup table that is materialized and measured once, then reused across joins.

    A table within ``BROADCAST_BYTES`` is broadcast. A larger one uses a salted shuffle join,
    which spreads the rows of hot keys over several tasks.
    """

    def __init__(self, table: DataFrame, *keys: str) -> None:
        self.table = materialize(table)
        self.keys = list(keys)
        self.size_bytes = measure_size_bytes(self.table)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES.of(self.table.sparkSession)

    def join(self, df: DataFrame, how: str = "left", costly: bool = False) -> DataFrame:
        """Join ``df`` to the table with a ``left``, ``inner``, ``left_semi`` or ``left_anti`` join.

        A shuffle join scans the keys of ``df`` first. Set ``costly`` if they are expensive to
        compute, e.g. parsed from JSON, to materialize ``df`` and compute them only once.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        return salted_join(
            materialize(df) if costly else df, self.table, self.keys, how
        )


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Shuffle join with hot keys salted, so that ``df`` is spread roughly evenly across tasks.

    A first pass counts rows per hash bucket of the join key. Oversized buckets are salted in
    proportion to their size, and only their ``table`` rows are replicated, once per salt. Adaptive
    query execution cannot be relied on for this: it skips a join if a side ends in an aggregate.
    """
    bucket = pmod(xxhash64(*keys), lit(_KEY_BUCKETS)).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    target_size = sum(bucket_sizes.values()) / min(
        get_shuffle_partitions(df.sparkSession), _KEY_BUCKETS // 2
    )
    if all(size <= target_size for size in bucket_sizes.values()):
        return df.join(table, list(keys), how)

    salts_per_bucket = [
        math.ceil(bucket_sizes.get(i, target_size) / target_size)
        for i in range(_KEY_BUCKETS)
    ]
    num_salts = get(from_json(lit(json.dumps(salts_per_bucket)), "array<int>"), bucket)
    salt_col = unique_column_name("_salt", df, table)
    salted_df = df.withColumn(salt_col, pmod(_row_hash(df), num_salts).cast("int"))
    replicated_df = table.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def _row_hash(df: DataFrame) -> Column:
    """Return a per-row hash that, unlike a random number, is stable across task retries.

    Column values distinguish rows within a partition, and the partition id distinguishes identical
    rows across partitions.
    """
    hashable_cols = [
        col("`" + name.replace("`", "``") + "`")
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.hash(*hashable_cols).cast("bigint") + spark_partition_id()


def unseen(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose unique ``key`` is not in ``existing_df``.

    Intended for large rows such as images. Only the keys are compared in a shuffle. ``df`` is then
    anti-joined to the existing keys or semi-joined to the new ones, whichever are fewer, so that
    neither an initial load nor a rerun shuffles the payloads.
    """
    if existing_df.select(key).isEmpty():
        return df
    existing_keys = existing_df.select(key, lit(True).alias("known"))
    flagged_keys = materialize(df.select(key).join(existing_keys, key, "left"))
    num_keys, num_existing = flagged_keys.agg(count("*"), count("known")).first()
    if 2 * num_existing <= num_keys:
        return Lookup(flagged_keys.filter("known").select(key), key).join(
            df, "left_anti"
        )
    return Lookup(flagged_keys.filter("known IS NULL").select(key), key).join(
        df, "left_semi"
    )
