"""Streaming ingestion from the ticket topic into the bronze, silver and gold tables."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, unhex
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import printed_month
from tillroll.functions.images import digest
from tillroll.operators.gold import GOLD_PATHS, spend_by_supermarket_category
from tillroll.operators.tickets import messages_to_silver, parse_messages
from tillroll.sources.layers import SILVER_WITH_ORIGIN_SCHEMA
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.first_seen import for_each_deduplicated_batch
from tillroll.streaming.queries import (
    start_parquet_append,
    await_all,
    overwrite_each_batch,
)

# Default trigger intervals for each layer.
SILVER_INTERVAL = "5 seconds"
GOLD_INTERVAL = "30 seconds"

GoldMode = Literal["cumulative", "latest"]


def process_tickets(
    messages: DataFrame,
    silver_path: str,
    gold_path: str,
    silver_interval: str | None = SILVER_INTERVAL,
    gold_interval: str | None = GOLD_INTERVAL,
    gold_mode: GoldMode = "cumulative",
    bronze_path: str | None = None,
) -> None:
    """Stream messages to silver, gold and optionally bronze, blocking until all queries terminate.

    Each layer reads the stream independently and has its own checkpoint. If one query fails, the
    others are stopped and its error is raised.
    """
    queries = [start_silver(messages, silver_path, silver_interval)]
    try:
        queries.append(start_gold(messages, gold_path, gold_interval, gold_mode))
        if bronze_path:
            queries.append(start_bronze(messages, bronze_path, silver_interval))
        await_all(*queries)
    finally:
        for query in queries:
            query.stop()


def start_bronze(
    messages: DataFrame, path: str, interval: str | None = SILVER_INTERVAL
) -> StreamingQuery:
    """Append every raw message to preserve it beyond the topic's retention period."""
    return start_parquet_append(
        messages.select("msg_offset", "sent_at", "msg_key", "value"), path, interval
    )


def start_silver(
    messages: DataFrame,
    path: str,
    interval: str | None = SILVER_INTERVAL,
    by_month: bool = False,
) -> StreamingQuery:
    """Append one silver row per message, optionally partitioned by the ticket's printed month.

    A malformed message produces a row of nulls instead of failing the query.
    """
    silver = messages_to_silver(messages)
    if by_month:
        silver_with_month = silver.withColumn("month", printed_month(col("date")))
        return start_parquet_append(silver_with_month, path, interval, ["month"])
    return start_parquet_append(silver, path, interval)


def start_gold(
    messages: DataFrame,
    path: str,
    interval: str | None = GOLD_INTERVAL,
    mode: GoldMode = "cumulative",
) -> StreamingQuery:
    """Overwrite gold after each micro-batch with running totals or the ``latest`` batch totals."""
    tickets = parse_messages(messages, *GOLD_PATHS).select("supermarket", "items")
    if mode == "cumulative":
        totals = spend_by_supermarket_category(tickets)
        return overwrite_each_batch(
            totals, path, lambda batch_df: batch_df, interval, "complete"
        )
    if mode != "latest":
        raise ValueError(f"unknown gold mode {mode!r}")
    return overwrite_each_batch(tickets, path, spend_by_supermarket_category, interval)


def start_deduplicated_silver(
    messages: DataFrame, path: str, interval: str | None = SILVER_INTERVAL
) -> list[StreamingQuery]:
    """Append the first occurrence of each payload to silver, deduplicating with no time limit.

    Null and empty messages are dropped. All others, including duplicates, are kept in ``_raw``.
    """
    silver = VersionedTable(messages.sparkSession, path, SILVER_WITH_ORIGIN_SCHEMA)

    def append_new_messages(
        new_messages: DataFrame, _: DataFrame, batch_id: int
    ) -> None:
        silver.append(messages_to_silver(new_messages), batch_id)

    non_empty = messages.filter(octet_length("value") > 0)
    hashed = non_empty.withColumn("digest", unhex(digest(col("value"))))
    raw_path = f"{path}/_raw/messages"
    return for_each_deduplicated_batch(
        hashed, "msg_offset", raw_path, silver, append_new_messages, interval
    )
