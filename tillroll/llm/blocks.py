"""Compute corpus-wide counts for the fingerprints of each text.

Aggregating one row per fingerprint and joining back would shuffle many times the corpus size.
Instead, texts are hash-partitioned into blocks by digest. A block sends each hash bucket one row
with its distinct fingerprints in that bucket, packed at four bytes each, and receives their counts
in the same order. Blocks and rows depend only on the corpus content, so task retries are
deterministic.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    greatest,
    lit,
    octet_length,
    pmod,
    when,
)

from tillroll.llm.arrays import Lists, run_start_mask
from tillroll.llm.columns import text_digest
from tillroll.llm.shuffles import freeing_shuffles
from tillroll.llm.tasks import Columns, arrow_schema, ship_package
from tillroll.scaling.joins import Lookup
from tillroll.scaling.reuse import materialize
from tillroll.settings import get_shuffle_partitions

BLOCK_BYTES = 3 << 20
_FINGERPRINTS_PER_BUCKET = 1 << 20
_ROW_BYTES = 40
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Block:
    """Distinct texts with their row counts, sorted by minimum id (nulls last), then digest."""

    number: int
    digests: pa.Array
    texts: pa.Array
    first_ids: pa.Array
    copies: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        """Build a block by deduplicating its rows on digest and summing their copy counts."""
        order = pc.sort_indices(
            rows, [("doc_id", "ascending"), ("digest", "ascending")]
        ).to_numpy()
        codes = (
            rows["digest"]
            .take(order)
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        first_indices = order[np.unique(codes, return_index=True)[1]]
        distinct = rows.select(["digest", "text", "doc_id"]).take(first_indices)
        copies = np.bincount(codes, rows["copies"].to_numpy()[order]).astype(np.int64)
        columns = (column.combine_chunks() for column in distinct.columns)
        return cls(rows["block"][0].as_py(), *columns, copies)


CountLookup = Callable[[np.ndarray], np.ndarray]


def map_counted_blocks(
    docs: DataFrame,
    fingerprint_fn: Callable[[pa.Array], np.ndarray],
    block_fn: Callable[[Block, CountLookup], Columns],
    schema: str,
    bytes_per_fingerprint: float,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count 64-bit fingerprints across distinct texts and materialize the output of ``block_fn``.

    ``block_fn(block, lookup_counts)`` passes its texts' fingerprints to ``lookup_counts`` to get
    their counts. Counts are consistent across blocks and never underestimated. They are
    overestimated only when two fingerprints collide on both bucket and low 32 bits, which affects
    about one in 4,000.
    """
    spark = docs.sparkSession
    ship_package(spark)
    output_schema = arrow_schema(schema)
    texts, total_bytes = _collapse_large_duplicate_groups(docs, block_bytes // 4)
    cores = spark.sparkContext.defaultParallelism
    n_blocks = max(cores, math.ceil(total_bytes / block_bytes))
    n_buckets = max(
        cores, int(total_bytes / bytes_per_fingerprint / _FINGERPRINTS_PER_BUCKET)
    )

    def to_bucketed_keys(fingerprints: np.ndarray) -> np.ndarray:
        return ((fingerprints >> 32) * n_buckets >> 32 << 32) | (
            fingerprints & 0xFFFFFFFF
        )

    def request_counts(rows: pa.Table) -> pa.Table:
        block = Block.of(rows)
        return _build_count_requests(
            block.number, to_bucketed_keys(fingerprint_fn(block.texts))
        )

    def process_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup_counts(fingerprints: np.ndarray) -> np.ndarray:
            packed = b"".join(responses.sort_by("bucket")["counts"].to_pylist())
            inverse = np.unique(to_bucketed_keys(fingerprints), return_inverse=True)[1]
            return np.frombuffer(packed, np.uint32)[inverse]

        return pa.table(block_fn(Block.of(rows), lookup_counts), output_schema)

    with_block_id = texts.withColumn("block", pmod(F.hash("digest"), lit(n_blocks)))
    blocks = _group_round_robin(with_block_id, "block", n_blocks)
    requests = blocks.applyInArrow(
        request_counts, "block int, bucket int, keys binary, counts binary"
    )
    responses = _group_round_robin(requests, "bucket", n_buckets).applyInArrow(
        _resolve_count_requests, "block int, bucket int, counts binary"
    )
    cogrouped = blocks.cogroup(_group_round_robin(responses, "block", n_blocks))
    with freeing_shuffles(spark):
        return materialize(cogrouped.applyInArrow(process_block, schema))


def _group_round_robin(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Partition equal-sized groups round-robin; hashing would give some task twice its share."""
    n_partitions = min(n_groups, get_shuffle_partitions(df.sparkSession))
    return df.repartitionById(n_partitions, id_col).groupBy(id_col)


def _collapse_large_duplicate_groups(
    docs: DataFrame, max_bytes: int
) -> tuple[DataFrame, int]:
    """Collapse each duplicate group larger than ``max_bytes`` into one row.

    Returns the resulting rows and their total size in bytes.
    """
    text = coalesce("text", lit(""))
    df = docs.select(text_digest(), col("doc_id").cast("bigint"), text)
    df = df.toDF("digest", "doc_id", "text")
    row_bytes = octet_length("text").cast("bigint") + _ROW_BYTES
    group_sizes = materialize(
        df.groupBy("digest").agg(
            F.max(row_bytes).alias("one"), F.sum(row_bytes).alias("all")
        )
    )
    is_skewed = col("all") > greatest("one", lit(max_bytes))
    total_bytes, n_skewed = group_sizes.agg(
        F.sum(when(is_skewed, col("one")).otherwise(col("all"))), count_if(is_skewed)
    ).first()
    df = df.withColumn("copies", lit(1).cast("bigint"))
    if not n_skewed:
        return df, total_bytes or 0
    skewed_keys = Lookup(group_sizes.filter(is_skewed).select("digest"), "digest")
    collapsed = (
        skewed_keys.join(df, "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id"), first("text"), F.sum("copies"))
    )
    return skewed_keys.join(df, "left_anti").union(collapsed), total_bytes


def _build_count_requests(block_id: int, keys: np.ndarray) -> pa.Table:
    """Build one row per bucket with the block's distinct keys and their local counts."""
    keys, counts = np.unique(keys, return_counts=True)
    buckets = (keys >> 32).astype(np.int32)
    starts = np.flatnonzero(run_start_mask(buckets))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "block": np.full(len(starts), block_id, np.int32),
            "bucket": buckets[starts],
            "keys": Lists(keys.astype(np.uint32), offsets).to_binary(),
            "counts": Lists(counts.astype(np.uint32), offsets).to_binary(),
        }
    )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    """Replace the per-block key counts in one bucket's requests with corpus-wide counts."""
    keys, counts = (
        Lists.of_bytes(questions[name].combine_chunks(), np.uint32)
        for name in ("keys", "counts")
    )
    inverse = np.unique(keys.values, return_inverse=True)[1]
    totals = np.minimum(np.bincount(inverse, counts.values), _MAX_COUNT).astype(
        np.uint32
    )
    global_counts = Lists(totals[inverse], keys.offsets).to_binary()
    return questions.select(["block", "bucket"]).append_column("counts", global_counts)
