"""Spark session setup with defaults for long-running receipt jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Streams checkpoint small tables in every micro-batch; let Spark clean them up afterwards.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Ticket and file digests for deduplication outgrow the heap, so keep streaming state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. This is a convenience; the library works with any session."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tillroll").config(map=options).getOrCreate()
