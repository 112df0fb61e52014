"""Stream deduplication that tracks the first occurrence of each digest, with no state expiry.

``dropDuplicates`` keeps an arbitrary row within a batch, cannot link a duplicate to its original,
and shuffles the payloads. Instead, one query lands the rows and their digests in a raw table. A
second streams only that table's ids and digests, maintains a stateful aggregate per digest, and
reads the new rows back by file position. No payload is hashed twice, cached or shuffled.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    current_timestamp,
    expr,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.scaling.joins import Lookup
from tillroll.scaling.reuse import materialize
from tillroll.sources.tables import empty_table
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.queries import start_with_landing_table, for_each_batch

# New rows are selected with 64-bit masks. Broadcast at most this many (up to 128 million rows).
_MAX_BROADCAST_MASKS = 2_000_000


def for_each_deduplicated_batch(
    stream: DataFrame,
    id_col: str,
    raw_path: str,
    table: VersionedTable,
    batch_handler: Callable[[DataFrame, DataFrame, int], None],
    interval: str | None,
) -> list[StreamingQuery]:
    """Land a stream, deduplicate it on ``digest`` and pass each micro-batch to a handler.

    The handler is called as ``batch_handler(new_rows, lineage, batch_id)``. ``new_rows`` contains
    the full row for each digest's first occurrence: the lowest ``id_col`` in the earliest batch.
    ``lineage`` maps every row's ``id_col`` to the ``first_id`` of its digest, or to null if the
    digest is null.
    """

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        keys = batch_df.filter("file IS NOT NULL").select("id", "digest", "file", "row")
        lineage = Lookup(_get_first_ids(batch_df), "digest").join(keys)
        new_rows = _read_rows_by_position(
            lineage.filter("is_new AND id = first_id"), stream.schema
        )
        batch_handler(
            new_rows, lineage.select(col("id").alias(id_col), "first_id"), batch_id
        )

    def start_downstream(landed: DataFrame) -> StreamingQuery:
        keys_and_states = _union_keys_and_digest_states(
            landed, id_col, resumed_after=table.mark
        )
        return for_each_batch(
            keys_and_states, table, deduplicate_batch, interval, "update"
        )

    return start_with_landing_table(stream, raw_path, start_downstream, interval)


def _union_keys_and_digest_states(
    landed: DataFrame, id_col: str, resumed_after: int | None
) -> DataFrame:
    """Union each row's id, digest and file position with the updated per-digest state."""
    keys = landed.select(id_col, "digest", "_metadata.file_path", "_metadata.row_index")
    keys = keys.toDF("id", "digest", "file", "row")
    # Order first by the batch the run resumed after, to tolerate clock skew between machines.
    arrival_order = struct(
        lit(resumed_after).cast("bigint").alias("run"),
        current_timestamp().alias("batch"),
        "id",
    ).cast("struct<run: bigint, batch: timestamp, id: bigint>")
    states = (
        keys.filter("digest IS NOT NULL")
        .withColumn("arrival", arrival_order)
        .groupBy("digest")
        .agg(count("*").alias("ever"), F.min("arrival")["id"].alias("earliest"))
    )
    return keys.unionByName(states, allowMissingColumns=True)


def _get_first_ids(batch_df: DataFrame) -> DataFrame:
    """Return ``first_id`` and ``is_new`` for each digest.

    A digest is new if all its rows are in this batch, so the rows stored never depend on a clock.
    """
    is_new = F.max("ever") == count("id")
    first_id = when(is_new, F.min("id")).otherwise(F.max("earliest"))
    by_digest = batch_df.filter("digest IS NOT NULL").groupBy("digest")
    return by_digest.agg(first_id.alias("first_id"), is_new.alias("is_new"))


def _read_rows_by_position(positions: DataFrame, schema: StructType) -> DataFrame:
    """Read the rows at the given ``file`` and ``row`` positions."""
    spark = positions.sparkSession
    masks = materialize(
        positions.groupBy("file", shiftright("row", 6).alias("_word")).agg(
            expr("bit_or(shiftleft(1L, int(row & 63)))").alias("_mask")
        )
    )
    mask_counts_by_file = dict(masks.groupBy("file").count().collect())
    if not mask_counts_by_file:
        return empty_table(spark, schema.toDDL())
    masks = masks.select(xxhash64("file").alias("_file"), "_word", "_mask")
    if sum(mask_counts_by_file.values()) <= _MAX_BROADCAST_MASKS:
        masks = broadcast(masks)
    row_index = col("_metadata.row_index")
    return (
        spark.read.schema(schema)
        .parquet(*map(unquote, mask_counts_by_file))
        .withColumns(
            {
                "_file": xxhash64("_metadata.file_path"),
                "_word": shiftright(row_index, 6),
                "_row": row_index,
            }
        )
        .join(masks, ["_file", "_word"])
        .filter("getbit(_mask, int(_row & 63)) = 1")
        .select(*schema.names)
    )
