"""Streaming jobs that run over the stored history until all of it is processed.

Most jobs stream the table's files in place; those that write gold are stopped and resumed midway.
Only jobs that depend on arrival order read a copy, split into ordered micro-batches.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, trunc

from tillroll.folders import make_work_folder
from tillroll.jobs.ingest import Models
from tillroll.jobs.upkeep import replay_bronze
from tillroll.operators.gold import compare_layers
from tillroll.operators.tickets import line_count
from tillroll.sources.layers import read_gold, read_silver
from tillroll.sources.tables import DataFolder
from tillroll.streaming import layers
from tillroll.streaming.categories import CategorizedLineTable
from tillroll.streaming.monitors import FrequentProducts, WindowedSpend
from tillroll.streaming.prices import LatestPrices, PriceDropAlerts
from tillroll.streaming.queries import await_all
from tillroll.streaming.replay import (
    split_into_batch_ranges,
    split_into_equal_ranges,
    replay,
    replay_in_place,
)
from tillroll.streaming.sessions import UploadSessions
from tillroll.streaming.timeouts import ExtractionTimeoutMonitor
from tillroll.streaming.uploads import UploadIngest


def process_ticket_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, slices: int = 2
) -> DataFrame:
    """Build silver and gold from one stream, with a restart, and compare them per supermarket."""
    out_dir = out_dir or make_work_folder(spark, "layers")
    silver_path = f"{out_dir}/silver"
    gold_path = f"{out_dir}/gold"
    for messages in _replay_messages_in_place(spark, data_dir, slices):
        layers.process_tickets(
            messages, silver_path, gold_path, silver_interval=None, gold_interval=None
        )
    return compare_layers(read_silver(spark, silver_path), read_gold(spark, gold_path))


def stream_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the messages into silver, one row per message, and return the table."""
    silver_path = out_dir or make_work_folder(spark, "silver")
    await_all(
        layers.start_silver(
            _stream_messages(spark, data_dir), silver_path, interval=None
        )
    )
    return read_silver(spark, silver_path, with_origin=True).drop("sent_at")


def stream_gold_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream to a gold table that covers only the last micro-batch: the latest month's messages."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or make_work_folder(spark, "gold")
    history = data.read("ticket_messages", parsing=False)
    last_month = history.agg(trunc(to_date(F.max("sent_at")), "month")).first()[0]
    is_recent = col("sent_at") >= lit(last_month)
    batch_filters = [~is_recent, is_recent]
    for messages in replay_in_place(
        data, "ticket_messages", batch_filters, last_at_once=True
    ):
        await_all(
            layers.start_gold(messages, f"{out_dir}/gold", interval=None, mode="latest")
        )
    return read_gold(spark, f"{out_dir}/gold")


def stream_gold_cumulative(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, slices: int = 3
) -> DataFrame:
    """Stream to a gold table that aggregates all messages cumulatively, and return it."""
    out_dir = out_dir or make_work_folder(spark, "gold")
    for messages in _replay_messages_in_place(spark, data_dir, slices):
        await_all(layers.start_gold(messages, f"{out_dir}/gold", interval=None))
    return read_gold(spark, f"{out_dir}/gold")


def bronze_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the raw messages into bronze, and rebuild a silver table from it.

    Bronze allows a parser fix to be applied to messages that are past the topic's retention period.
    """
    out_dir = out_dir or make_work_folder(spark, "bronze")
    await_all(
        layers.start_bronze(
            _stream_messages(spark, data_dir), f"{out_dir}/bronze", interval=None
        )
    )
    silver_df = replay_bronze(spark, f"{out_dir}/bronze", f"{out_dir}/silver")
    return silver_df.select(
        "msg_offset",
        to_date("sent_at").alias("sent_day"),
        "value_sha256",
        "supermarket",
        "total",
        line_count(silver_df).alias("line_count"),
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, slices: int = 2
) -> DataFrame:
    """Stream deduplicated messages into silver, keeping the first occurrence of each."""
    out_dir = out_dir or make_work_folder(spark, "first-messages")
    silver_path = f"{out_dir}/silver"
    for messages in _replay_messages_by_offset(spark, data_dir, out_dir, slices):
        await_all(
            layers.start_deduplicated_silver(messages, silver_path, interval=None)
        )
    deduplicated_df = read_silver(spark, silver_path, with_origin=True)
    return deduplicated_df.select("msg_offset", "sent_at", "supermarket", "total")


def stream_ingest_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, slices: int = 2
) -> DataFrame:
    """Stream uploads through the extractor, skip duplicate files and return a status per upload."""
    return _run_upload_ingest(spark, data_dir, out_dir, slices).statuses.read()


def stream_raw_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, slices: int = 2
) -> DataFrame:
    """Run the streaming ingest, and link each archived file to its extractor reply.

    Rejected, resent and unreadable files are archived too, so that any extraction can be audited.
    """
    return _run_upload_ingest(spark, data_dir, out_dir, slices).trace_readings()


def stream_windowed_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate tickets, spend and unparseable totals per supermarket over sliding windows.

    Windows are one hour long and slide every 30 minutes.
    """
    job = WindowedSpend(spark, out_dir or make_work_folder(spark, "windows"))
    await_all(job.start(_stream_messages(spark, data_dir), interval=None))
    return job.read()


def stream_categorize_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Categorize line items by reviewed labels and rules; return totals per category and source."""
    data = DataFolder(spark, data_dir)
    job = CategorizedLineTable(spark, out_dir or make_work_folder(spark, "categorized"))
    labels = data.read("product_labels")
    rules = data.read("category_rules")
    await_all(job.start(data.stream("ticket_messages"), labels, rules, interval=None))
    return job.totals()


def stream_extraction_timeouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each accepted upload got a reply within five minutes, and its latency."""
    data = DataFolder(spark, data_dir)
    monitor = ExtractionTimeoutMonitor(
        spark, out_dir or make_work_folder(spark, "timeouts")
    )
    if not monitor.closed:
        replies = data.stream("extractor_replies", parsing=False)
        await_all(monitor.start(data.stream("receipt_uploads"), replies, interval=None))
        monitor.close()
    return monitor.outcomes()


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize uploads by user, and return each session's file, distinct file and byte counts."""
    job = UploadSessions(spark, out_dir or make_work_folder(spark, "sessions"))
    await_all(
        job.start(DataFolder(spark, data_dir).stream("receipt_uploads"), interval=None)
    )
    return job.read()


def stream_latest_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the messages and return the latest printed price per product and supermarket."""
    job = LatestPrices(spark, out_dir or make_work_folder(spark, "prices"))
    await_all(job.start(_stream_messages(spark, data_dir), interval=None))
    return job.read()


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, slices: int = 2
) -> DataFrame:
    """Return alerts for products at least 10% below their previous price at that supermarket."""
    out_dir = out_dir or make_work_folder(spark, "alerts")
    job = PriceDropAlerts(spark, out_dir)
    for messages in _replay_messages_by_offset(spark, data_dir, out_dir, slices):
        await_all(job.start(messages, interval=None))
    return job.read()


def approx_frequent_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the products on at least 0.1% of all streamed line items, using a fixed-size sketch."""
    job = FrequentProducts(
        spark, out_dir or make_work_folder(spark, "frequent-products")
    )
    await_all(job.start(_stream_messages(spark, data_dir), interval=None))
    return job.read()


def _run_upload_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None, slices: int
) -> UploadIngest:
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or make_work_folder(spark, "upload-ingest")
    history = data.read("receipt_uploads")
    job = UploadIngest(spark, out_dir)
    models = Models.recorded(data.read("extractor_replies", parsing=False))
    batch_filters = split_into_batch_ranges(history, "upload_id", slices)
    for uploads in replay(history, batch_filters, f"{out_dir}/inbox"):
        await_all(job.start(uploads, models, interval=None))
    return job


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).stream("ticket_messages")


def _replay_messages_in_place(
    spark: SparkSession, data_dir: str, slices: int
) -> Iterator[DataFrame]:
    data = DataFolder(spark, data_dir)
    offset_ranges = split_into_equal_ranges(
        data.read("ticket_messages", parsing=False), "msg_offset", slices
    )
    return replay_in_place(data, "ticket_messages", offset_ranges)


def _replay_messages_by_offset(
    spark: SparkSession, data_dir: str, out_dir: str, slices: int
) -> Iterator[DataFrame]:
    history = DataFolder(spark, data_dir).read("ticket_messages")
    return replay(
        history,
        split_into_batch_ranges(history, "msg_offset", slices),
        f"{out_dir}/inbox",
    )
