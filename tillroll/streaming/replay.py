"""Replay historical data through a streaming job in a given order to backfill its tables."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillroll.folders import Folder, make_unique_name
from tillroll.sources.tables import (
    BATCH_BYTES,
    TABLE_SCHEMAS,
    DataFolder,
    write_to_inbox,
    scanned_bytes,
    repartition_for_parsing,
    stream_files,
    stream_inbox,
)


def split_into_batch_ranges(
    df: DataFrame, column: str, min_ranges: int
) -> list[Column]:
    """Split a stored table into micro-batch-sized ranges with :func:`split_into_equal_ranges`."""
    return split_into_equal_ranges(
        df, column, max(min_ranges, math.ceil(scanned_bytes(df) / BATCH_BYTES))
    )


def split_into_equal_ranges(
    df: DataFrame, column: str, num_ranges: int
) -> list[Column]:
    """Return predicates that split ``df`` into consecutive ranges of an integer column."""
    lower, upper = (
        bound or 0 for bound in df.agg(F.min(column), F.max(column)).first()
    )
    ends = [
        lower + (upper - lower) * step // num_ranges
        for step in range(1, num_ranges + 1)
    ]
    starts = [lower, *(end + 1 for end in ends)]
    return [col(column).between(start, end) for start, end in zip(starts, ends)]


def replay_in_place(
    data: DataFolder, table: str, slices: Sequence[Column], last_at_once: bool = False
) -> Iterator[DataFrame]:
    """Yield streams over a table's files, adding one slice per iteration without copying data.

    Run the job to completion on each yielded stream. Each slice is a separate source with its own
    offsets in the job's checkpoint, and sees no files until its iteration. It is then read in
    bounded micro-batches. With ``last_at_once``, the last slice is read as a single micro-batch.

    Each slice scans all row groups that its predicate cannot prune, so use only a few slices.
    The table and the slices must not change until the job has processed them all.
    """
    scan = data.read(table, parsing=False)
    placeholder_path = f"{data.path}/{make_unique_name('withheld')}"

    def stream_slice(index: int, current_index: int) -> DataFrame:
        path = data.path_of(table) if index <= current_index else placeholder_path
        single_batch = last_at_once and index == len(slices) - 1
        return stream_files(
            data.spark, path, TABLE_SCHEMAS[table], single_batch
        ).filter(slices[index])

    for current_index in range(len(slices)):
        sources = (stream_slice(index, current_index) for index in range(len(slices)))
        yield repartition_for_parsing(
            reduce(lambda acc, df: acc.union(df), sources), scan
        )


def replay(df: DataFrame, slices: Sequence[Column], inbox: str) -> Iterator[DataFrame]:
    """Publish slices to the ``inbox`` directory one at a time, yielding its stream after each.

    Run the job to completion on each yielded stream. It resumes from its checkpoint, so it reads
    only the new slice, as one micro-batch. The rows are partitioned in a single pass. Rerunning an
    interrupted replay with the same inbox publishes only the remaining slices.
    """
    folder = Folder(df.sparkSession, inbox)
    staging_dir = "_slices"
    if not folder.holds(staging_dir):
        slice_id = coalesce(
            *(when(predicate, index) for index, predicate in enumerate(slices))
        )
        write_to_inbox(
            df.withColumn("slice", slice_id), inbox, staging_dir, partition_by=["slice"]
        )
    for index in range(len(slices)):
        pending_dir = f"{staging_dir}/slice={index}"
        published_dir = f"slice-{index}"
        if folder.holds(pending_dir):
            folder.rename(pending_dir, published_dir)
        if folder.holds(published_dir):
            yield stream_inbox(df.sparkSession, inbox, df.schema)
