"""Helpers to start streaming queries with exactly-once output and await their termination."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.folders import Folder
from tillroll.sources.plain import store
from tillroll.sources.tables import FILE_STREAM_OPTIONS
from tillroll.sources.versioned import VersionedTable

_CHECKPOINT_DIR = "_checkpoint"
_POLL_SECONDS = 1


def start_parquet_append(
    stream: DataFrame, path: str, interval: str | None, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to a Parquet directory that is new or was written by this function."""
    # The sink would hide files from other writers and skip batches that another sink has logged.
    folder = Folder(stream.sparkSession, path)
    if not folder.holds(_CHECKPOINT_DIR) and folder.names():
        raise ValueError(f"{path} has files but no checkpoint; start in a new folder")
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start(writer, path, interval)


def for_each_batch(
    stream: DataFrame,
    table: VersionedTable,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, batch_id)`` for each batch not yet committed to ``table``.

    The handler's last step must be to write to ``table`` with the batch id as its mark.
    """
    # A new checkpoint would restart batch ids at 0, so new batches would look already committed.
    if table.mark is not None and not Folder(table.spark, table.path).holds(
        _CHECKPOINT_DIR
    ):
        raise ValueError(
            f"{table.path} has rows but no checkpoint; start in a new folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.covers(batch_id):
            # Already committed, but stateful operators save their state only if the batch runs.
            batch_df.write.format("noop").mode("append").save()
        else:
            batch_handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start(writer, table.path, interval)


def overwrite_each_batch(
    stream: DataFrame,
    path: str,
    transform: Callable[[DataFrame], DataFrame],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Overwrite the plain table at ``path`` with each transformed batch. Replays are idempotent."""

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        store(transform(batch_df), path)

    return _start(
        stream.writeStream.outputMode(output_mode).foreachBatch(overwrite_table),
        path,
        interval,
    )


def start_with_landing_table(
    stream: DataFrame,
    path: str,
    start_downstream: Callable[[DataFrame], StreamingQuery],
    interval: str | None,
) -> list[StreamingQuery]:
    """Append a stream to a landing table and call ``start_downstream`` on a stream of that table.

    The downstream query can rescan small columns as needed while the source is read only once.
    Its batches have no size limit, so rows that landed together are never split across batches.
    """
    landing_query = start_parquet_append(stream, path, interval)
    try:
        if interval is None:
            await_all(landing_query)
        reader = stream.sparkSession.readStream.schema(stream.schema)
        landed = reader.option("maxFileAge", FILE_STREAM_OPTIONS["maxFileAge"]).parquet(
            path
        )
        return [landing_query, start_downstream(landed)]
    except BaseException:
        landing_query.stop()
        raise


def await_all(*jobs: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = [
        query for job in jobs for query in (job if isinstance(job, list) else [job])
    ]
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def _start(writer: DataStreamWriter, path: str, interval: str | None) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", f"{path}/{_CHECKPOINT_DIR}")
        .trigger(**trigger)
        .start()
    )
