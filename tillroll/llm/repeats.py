"""Exact substring deduplication using suffix arrays and longest previous factors.

A corpus is too large for a single suffix array, so suffixes are partitioned by content:

1. Split texts into pieces around anchors shared by identical windows
   (:mod:`tillroll.llm.minimizers`). Drop pieces whose anchor occurs only once in the corpus.
2. Aggregate identical pieces. Every occurrence after the first is a full duplicate.
3. Build a suffix array over each anchor's distinct pieces. Its longest previous factors
   (:mod:`tillroll.llm.suffix_array`) identify the substrings that occurred earlier.

Hashes are only used for partitioning; matching compares bytes. To limit skew, pieces with a hot
anchor are split into single windows and partitioned by full content, so each group fits in a task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillroll.functions.evaluation import let
from tillroll.llm.arrays import Lists, run_start_mask
from tillroll.llm.blocks import BLOCK_BYTES, Block, CountLookup, map_counted_blocks
from tillroll.llm.columns import (
    make_struct,
    text_digest,
    with_struct_fields,
    join_lookup,
)
from tillroll.llm.minimizers import MAX_WINDOW, split_into_pieces
from tillroll.llm.suffix_array import find_anchored_factors
from tillroll.llm.tasks import Columns, map_partitions, rebatch_by_key

_SPAN_SCHEMA = "digest binary, start int, end int"


@dataclass(frozen=True)
class RepeatRule:
    """Deduplication settings: remove each window of ``min_bytes`` that also occurs elsewhere.

    With ``keep_first``, the other occurrence must be earlier, ordered by ``doc_id`` (nulls last,
    ties broken by digest) and then offset. Windows may overlap or belong to the same document, and
    are matched against the original input. ``hot_anchor`` and ``block_bytes`` are tuning options
    that never affect the result.
    """

    min_bytes: int = 200
    keep_first: bool = True
    hot_anchor: int = 1 << 15
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 1 <= self.min_bytes <= MAX_WINDOW:
            raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW}")


def find_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Add ``repeats``, the maximal byte ranges (``start``, ``end``) to remove, and ``kept_bytes``.

    Texts are treated as UTF-8 and nulls as empty. Each row counts as an occurrence, so duplicate
    rows are repeats. With ``keep_first``, rows tied on both id and text all count as the first.
    """
    offsets_df, offsets_col = _with_repeat_offsets(docs, rule)
    cuts = col(offsets_col)
    result = make_struct(
        repeats=_offsets_to_ranges(cuts),
        kept_bytes=let(_text_as_binary(), partial(_remove_byte_ranges, cuts)),
    )
    return with_struct_fields(offsets_df, result).drop(offsets_col)


def remove_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Remove the ranges found by :func:`find_repeats` from ``text``, keeping all rows and columns.

    Partially covered characters are kept so that texts remain valid UTF-8. Nulls are preserved.
    """
    offsets_df, offsets_col = _with_repeat_offsets(docs, rule)
    cuts = col(offsets_col)
    kept_bytes = let(
        _text_as_binary(),
        lambda data: _remove_byte_ranges(_align_to_utf8_boundaries(cuts, data), data),
    )
    text = when(size(cuts) > 0, kept_bytes.cast("string")).otherwise(col("text"))
    return with_struct_fields(offsets_df, make_struct(text=text)).to(
        docs.schema.toNullable()
    )


def _with_repeat_offsets(docs: DataFrame, rule: RepeatRule) -> tuple[DataFrame, str]:
    """Add an array column of repeat start/end offsets and return the DataFrame and column name."""
    candidates_df = map_counted_blocks(
        docs,
        lambda texts: split_into_pieces(
            Lists.of_bytes(texts), rule.min_bytes
        ).fingerprint,
        partial(_find_candidate_ranges, rule),
        f"{_SPAN_SCHEMA}, first_id bigint, copied boolean, "
        "piece struct<data binary, anchor bigint, anchor_at int, hot boolean, n bigint>",
        rule.min_bytes / 4,
        rule.block_bytes,
    )
    duplicates_df = candidates_df.filter("copied").select(
        "digest", "first_id", "copied"
    )
    joined_df, lookup_col = join_lookup(
        docs,
        text_digest(),
        _compute_repeat_offsets(candidates_df, rule).join(
            duplicates_df, "digest", "full"
        ),
    )
    lookup = col(lookup_col)
    is_first = lit(rule.keep_first) & col("doc_id").eqNullSafe(lookup["first_id"])
    full_range = when(
        lookup["copied"] & ~is_first, F.array(lit(0), octet_length("text"))
    )
    return (
        joined_df.withColumn(
            lookup_col, coalesce(full_range, lookup["cuts"], F.array())
        ),
        lookup_col,
    )


def _find_candidate_ranges(
    rule: RepeatRule, block: Block, count: CountLookup
) -> Columns:
    """Return the byte ranges in a block that may be duplicates.

    The output lists the distinct pieces with a shared anchor, then the ranges that duplicate those
    pieces within the block, and finally an empty range for each text with exact duplicates.
    """
    texts = Lists.of_bytes(block.texts)
    pieces = split_into_pieces(texts, rule.min_bytes)
    counts = count(pieces.fingerprint)
    start, end, anchor, fingerprint, counts = (
        array[counts > 1] for array in (*pieces, counts)
    )
    text_idx = np.searchsorted(texts.offsets, start, "right") - 1

    data, first_seen = texts.values.tobytes(), {}
    spans = enumerate(zip(memoryview(start), memoryview(end)))
    first_idx = np.fromiter(
        (first_seen.setdefault(data[a:b], i) for i, (a, b) in spans), np.int64
    )
    is_first = first_idx == np.arange(len(first_idx))
    piece_columns = {
        "data": pa.array(list(first_seen), pa.binary()),
        "anchor": fingerprint[is_first].view(np.int64),
        "anchor_at": (anchor - start)[is_first].astype(np.int32),
        "hot": counts[is_first] > rule.hot_anchor,
        "n": np.bincount(first_idx, minlength=len(first_idx))[is_first],
    }
    duplicate_idx = np.flatnonzero((block.copies > 1) & (texts.sizes >= rule.min_bytes))
    text_idx, start, end = map(
        np.concatenate,
        zip(
            (text_idx[is_first], start[is_first], end[is_first]),
            _merge_overlapping_ranges(texts.offsets, start[~is_first], end[~is_first]),
            (duplicate_idx, texts.offsets[duplicate_idx], texts.offsets[duplicate_idx]),
        ),
    )
    piece = pa.record_batch(piece_columns).to_struct_array()
    return {
        "digest": block.digests.take(text_idx),
        "start": start - texts.offsets[text_idx],
        "end": end - texts.offsets[text_idx],
        "first_id": block.first_ids.take(text_idx),
        "copied": start == end,
        "piece": pa.concat_arrays(
            [piece, pa.nulls(len(text_idx) - len(piece), piece.type)]
        ),
    }


def _merge_overlapping_ranges(
    offsets: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping ranges and return each with the index of the list that contains it."""
    start, end = np.sort(start), np.sort(end)
    is_range_start = np.ones(len(start), bool)
    is_range_start[1:] = start[1:] >= end[:-1]
    start = start[is_range_start]
    end = end[np.roll(is_range_start, -1)]
    return np.searchsorted(offsets, start, "right") - 1, start, end


def _compute_repeat_offsets(candidates_df: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return ``digest`` and ``cuts`` for each text that contains repeats.

    Every piece is initially counted as a repeat, and suffix array corrections cancel out the first
    occurrences. This avoids a join against the many occurrences of a frequent piece.
    """
    pieces_df = _split_skewed_pieces(candidates_df, rule.min_bytes)
    sort_key = struct(
        col("first_id").isNull().alias("no_id"), "first_id", "digest", "start"
    )
    distinct_df = (
        pieces_df.filter(col("data").isNotNull())
        .groupBy("anchor", "anchor_at", "data")
        .agg(F.min(sort_key).alias("first"), F.sum("n").alias("n"))
        .repartition("anchor")
        .sortWithinPartitions("anchor", "first")
        .select("anchor", "anchor_at", "data", "n", "first.digest", "first.start")
    )
    corrections_df = map_partitions(
        distinct_df,
        partial(_compute_weight_corrections, rule),
        f"{_SPAN_SCHEMA}, weight int",
    )
    boundary_events = F.array(
        make_struct(at=col("start"), step=col("weight")),
        make_struct(at=col("end"), step=-col("weight")),
    )
    depth = F.sum("step").over(Window.partitionBy("digest").orderBy("at"))
    return (
        corrections_df.union(pieces_df.select("digest", "start", "end", lit(1)))
        .repartition("digest")
        .select("digest", inline(boundary_events))
        .groupBy("digest", "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("depth", depth)
        .filter("(depth > 0) != (depth - step > 0)")
        .groupBy("digest")
        .agg(sort_array(collect_list("at")).alias("cuts"))
    )


def _split_skewed_pieces(candidates_df: DataFrame, window_size: int) -> DataFrame:
    """Explode pieces with a hot anchor into single windows, each anchored by its own hash."""
    is_hot, shift = col("hot"), col("shift")
    max_shift = when(is_hot, col("end") - col("start") - window_size).otherwise(0)
    data = substring("data", shift + 1, lit(window_size))
    window_columns = {
        "start": col("start") + shift,
        "end": col("start") + shift + window_size,
        "data": data,
        "anchor": xxhash64(data),
        "anchor_at": lit(0),
    }
    return (
        candidates_df.select("digest", "first_id", "start", "end", "piece.*")
        .withColumn("shift", explode(sequence(lit(0), max_shift)))
        .withColumns(
            {
                name: when(is_hot, expr).otherwise(col(name))
                for name, expr in window_columns.items()
            }
        )
    )


def _compute_weight_corrections(
    rule: RepeatRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield weight -1 for each piece that is not a full duplicate and 1 for its repeated ranges."""
    for batch in rebatch_by_key(batches, "anchor"):
        pieces = Lists.of_bytes(batch["data"])
        offsets = pieces.offsets
        anchors = offsets[:-1] + batch["anchor_at"].to_numpy()
        groups = np.cumsum(run_start_mask(batch["anchor"].to_numpy()))

        retained_idx = np.flatnonzero((batch["n"].to_numpy() == 1) | rule.keep_first)
        spans = [(-1, retained_idx, offsets[retained_idx], offsets[retained_idx + 1])]
        for start, source, length in find_anchored_factors(
            pieces, anchors, groups, rule.min_bytes
        ):
            if not rule.keep_first:
                start = np.concatenate([start, source])
                length = np.tile(length, 2)
            spans.append(
                (1, *_merge_overlapping_ranges(offsets, start, start + length))
            )

        text_shift = batch["start"].to_numpy() - offsets[:-1]
        for weight, piece_idx, start, end in spans:
            yield {
                "digest": batch["digest"].take(piece_idx),
                "start": start + text_shift[piece_idx],
                "end": end + text_shift[piece_idx],
                "weight": np.full(len(piece_idx), weight),
            }


def _text_as_binary() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _offsets_to_ranges(offsets: Column) -> Column:
    """Convert an even-length array of offsets to (``start``, ``end``) structs."""
    starts = F.filter(offsets, lambda _, i: i % 2 == 0)
    ends = F.filter(offsets, lambda _, i: i % 2 == 1)
    return zip_with(starts, ends, lambda start, end: make_struct(start=start, end=end))


def _remove_byte_ranges(cuts: Column, data: Column) -> Column:
    """Return ``data`` without the byte ranges in ``cuts``."""

    def extract_span(span: Column) -> Column:
        return substring(data, span["start"] + 1, span["end"] - span["start"]).cast(
            "string"
        )

    retained_ranges = _offsets_to_ranges(
        concat(F.array(lit(0)), cuts, F.array(F.length(data)))
    )
    return array_join(transform(retained_ranges, extract_span), "").cast("binary")


def _align_to_utf8_boundaries(cuts: Column, data: Column) -> Column:
    """Shrink the ranges in ``cuts`` to UTF-8 character boundaries."""

    def find_nearest_boundary(offset: Column, direction: int) -> Column:
        def is_boundary(pos: Column) -> Column:
            return ~substring(data, pos + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))

        candidates = sequence(offset, greatest(offset + 3 * direction, lit(0)))
        return coalesce(get(F.filter(candidates, is_boundary), 0), offset)

    aligned_ranges = transform(
        _offsets_to_ranges(cuts),
        lambda span: F.array(
            find_nearest_boundary(span["start"], 1),
            find_nearest_boundary(span["end"], -1),
        ),
    )
    return flatten(F.filter(aligned_ranges, lambda span: span[0] < span[1]))
