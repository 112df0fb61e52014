"""The ticket topic, backed by either Kafka or a folder of Parquet files.

Both provide ``msg_offset, sent_at, msg_key, value``, so every job runs on either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
)

from tillroll.folders import make_unique_name
from tillroll.functions.dates import timestamp_to_utc_ntz
from tillroll.schemas import MESSAGE_SCHEMA
from tillroll.sources.tables import (
    FILE_STREAM_OPTIONS,
    write_to_inbox,
    read_parquet,
    stream_inbox,
)

# Low bits of `msg_offset` that hold the Kafka partition; enough for 4096 partitions.
PARTITION_BITS = 12


class Topic(Protocol):
    """Interface for publishing and consuming ticket messages."""

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish ``msg_key`` and ``value``. Idempotent per ``label`` if the topic supports it."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the messages, starting from the earliest."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish the messages from all executors in parallel."""
        records = messages.select(col("msg_key").alias("key"), "value")
        records.write.format("kafka").options(**self._options(topic=self.name)).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the messages, starting from the earliest offset."""
        options = self._options(subscribe=self.name, startingOffsets="earliest")
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``msg_offset`` is unique and increasing per partition."""
    return records.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("msg_offset"),
        timestamp_to_utc_ntz(col("timestamp")).alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic with one subfolder per published batch.

    ``msg_offset`` and ``sent_at`` are kept if the publisher supplies them, and generated otherwise.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=FILE_STREAM_OPTIONS.copy)

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish a batch atomically. Idempotent per ``label``."""
        if "sent_at" not in messages.columns:
            messages = messages.withColumn(
                "sent_at", timestamp_to_utc_ntz(current_timestamp())
            )
        if "msg_offset" not in messages.columns:
            max_offset = (
                self.read(messages.sparkSession).agg(F.max("msg_offset")).first()[0]
                or 0
            )
            messages = messages.withColumn(
                "msg_offset", monotonically_increasing_id() + max_offset + 1
            )
        batch_df = messages.select("msg_offset", "sent_at", "msg_key", "value")
        write_to_inbox(batch_df, self.path, label or make_unique_name("batch"))

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the messages, oldest file first."""
        return stream_inbox(spark, self.path, MESSAGE_SCHEMA, **self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return read_parquet(
            spark, self.path, MESSAGE_SCHEMA, recursiveFileLookup="true"
        )
