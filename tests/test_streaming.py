"""Check that streams match batch results across micro-batch boundaries, restarts and replays."""

import re
import time
from collections import Counter
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.builders import NOON, line, message, reply, table, to_sorted_tuples, upload
from tests.comparison import assert_matches_sql
from tillroll.jobs.ingest import Models
from tillroll.plans.sql import load_statement
from tillroll.plans.streams import stream_gold_latest
from tillroll.sources.layers import read_gold, read_silver
from tillroll.sources.tables import (
    FILE_STREAM_OPTIONS,
    TABLE_SCHEMAS,
    DataFolder,
    write_to_inbox,
    stream_inbox,
)
from tillroll.sources.topics import FolderTopic
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming import layers
from tillroll.streaming.categories import CategorizedLineTable
from tillroll.streaming.monitors import FrequentProducts, WindowedSpend
from tillroll.streaming.prices import LatestPrices, PriceDropAlerts
from tillroll.streaming.queries import await_all
from tillroll.streaming.replay import split_into_batch_ranges, replay
from tillroll.streaming.sessions import UploadSessions
from tillroll.streaming.timeouts import ExtractionTimeoutMonitor
from tillroll.streaming.uploads import UploadIngest


def delete_last_commits(folder: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after a batch is written."""
    for commits_dir in folder.glob("**/_checkpoint/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def data(spark, awkward_dir) -> DataFolder:
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def rough_ride(data, tmp_path):
    """Replay a table as a stream in three batches, simulating a crash after the second."""

    def replay_with_crash(name: str, in_order: bool = False):
        df = data.read(name)
        key = df.columns[0]
        hash_filters = [pmod(F.hash(key), lit(3)) == bucket for bucket in range(3)]
        batch_filters = (
            split_into_batch_ranges(df, key, 3) if in_order else hash_filters
        )
        for batch, stream in enumerate(replay(df, batch_filters, f"{tmp_path}/inbox")):
            yield stream
            if batch == 1:
                delete_last_commits(tmp_path)

    return replay_with_crash


@pytest.fixture
def send(spark, tmp_path):
    """Publish messages to a topic, and return its stream."""
    topic = FolderTopic(f"{tmp_path}/topic")

    def publish(*messages):
        if messages:
            topic.publish(table(spark, "ticket_messages", messages))
        return topic.subscribe(spark)

    return publish


def test_last_month_is_one_batch_across_multiple_files(
    spark, tmp_path, data, monkeypatch
):
    monkeypatch.setitem(FILE_STREAM_OPTIONS, "maxBytesPerTrigger", "1")
    data.read("ticket_messages").repartition(3).write.parquet(
        f"{tmp_path}/ticket_messages.parquet"
    )
    gold = stream_gold_latest(spark, str(tmp_path), str(tmp_path))
    assert_matches_sql(gold, load_statement("stream_gold_latest"), data.path)
    assert len(list(tmp_path.glob("gold/_checkpoint/commits/[0-9]*"))) == 3 + 1


def test_latest_gold_replay_is_idempotent(spark, tmp_path, data):
    for crashed in (False, False, True):
        if crashed:
            delete_last_commits(tmp_path)
        gold = stream_gold_latest(spark, data.path, str(tmp_path))
        assert_matches_sql(gold, load_statement("stream_gold_latest"), data.path)


@pytest.mark.parametrize(
    ("job", "source", "in_order", "result"),
    [
        (WindowedSpend, "ticket_messages", False, "stream_windowed_spend"),
        (LatestPrices, "ticket_messages", False, "stream_latest_prices"),
        (PriceDropAlerts, "ticket_messages", True, "stream_price_drop_alerts"),
        (UploadSessions, "receipt_uploads", False, "stream_upload_sessions"),
    ],
)
def test_stateful_jobs_match_sql(
    spark, tmp_path, data, rough_ride, job, source, in_order, result
):
    for stream in rough_ride(source, in_order):
        await_all(job(spark, f"{tmp_path}/out").start(stream, None))
    assert_matches_sql(
        job(spark, f"{tmp_path}/out").read(), load_statement(result), data.path
    )


def test_message_deduplication_matches_sql(spark, tmp_path, data, rough_ride):
    for messages in rough_ride("ticket_messages", in_order=True):
        await_all(
            layers.start_deduplicated_silver(messages, f"{tmp_path}/silver", None)
        )
    silver = read_silver(spark, f"{tmp_path}/silver", with_origin=True)
    deduplicated_df = silver.select("msg_offset", "sent_at", "supermarket", "total")
    assert_matches_sql(
        deduplicated_df, load_statement("stream_drop_resends"), data.path
    )


def test_duplicate_is_dropped_after_clock_moves_backward(spark, tmp_path, send):
    silver_path = tmp_path / "silver"

    def run(messages) -> None:
        await_all(layers.start_deduplicated_silver(messages, str(silver_path), None))

    run(send(message(1, line("milk", "1"))))
    # Replay the first batch with a far-future timestamp to simulate clock skew.
    offset_log = silver_path / "_checkpoint" / "offsets" / "0"
    patched_text, n_replacements = re.subn(
        r'(?<="batchTimestampMs":)\d+', "9" * 13, offset_log.read_text()
    )
    assert n_replacements == 1
    offset_log.write_text(patched_text)
    offset_log.with_name(".0.crc").unlink(missing_ok=True)
    delete_last_commits(tmp_path)
    run(send())
    run(send(message(2, line("milk", "1")), message(3, line("tea", "2"))))
    assert to_sorted_tuples(
        read_silver(spark, str(silver_path), with_origin=True), "msg_offset"
    ) == [(1,), (3,)]


def test_upload_ingestion_matches_sql(spark, tmp_path, data, rough_ride):
    models = Models.recorded(data.read("extractor_replies"))
    topic = FolderTopic(f"{tmp_path}/topic")
    for uploads in rough_ride("receipt_uploads", in_order=True):
        job = UploadIngest(spark, str(tmp_path))
        await_all(job.start(uploads, models, None, topic))
    assert_matches_sql(
        job.statuses.read(), load_statement("stream_ingest_uploads"), data.path
    )
    assert to_sorted_tuples(topic.read(spark), "msg_offset") == to_sorted_tuples(
        job.tickets.read(), "upload_id"
    )


def test_line_categorization_matches_sql(spark, tmp_path, data, rough_ride):
    labels = data.read("product_labels")
    rules = data.read("category_rules")
    for messages in rough_ride("ticket_messages"):
        job = CategorizedLineTable(spark, str(tmp_path))
        await_all(job.start(messages, labels, rules, None))
    assert_matches_sql(
        job.totals(), load_statement("stream_categorize_lines"), data.path
    )
    assert job.lines.read().count() == job.totals().agg(F.sum("lines")).first()[0]


def test_timeouts_are_independent_of_stream_arrival_order(
    spark, tmp_path, data, rough_ride
):
    replies = data.read("extractor_replies")
    reply_streams = replay(
        replies,
        split_into_batch_ranges(replies, "upload_id", 3)[::-1],
        f"{tmp_path}/replies",
    )
    for uploads in rough_ride("receipt_uploads"):
        monitor = ExtractionTimeoutMonitor(spark, str(tmp_path))
        await_all(monitor.start(uploads, next(reply_streams), None))
    monitor.close()
    monitor.close()
    with pytest.raises(RuntimeError, match="closed"):
        monitor.start(uploads, replies, None)
    assert_matches_sql(
        monitor.outcomes(), load_statement("stream_extraction_timeouts"), data.path
    )


def test_reply_is_buffered_until_late_upload_arrives(spark, tmp_path):
    def process_batch(label: str, **rows_by_table) -> ExtractionTimeoutMonitor:
        streams = []
        for name, batch in rows_by_table.items():
            write_to_inbox(table(spark, name, batch), f"{tmp_path}/{name}", label)
            streams.append(
                stream_inbox(spark, f"{tmp_path}/{name}", TABLE_SCHEMAS[name])
            )
        monitor = ExtractionTimeoutMonitor(spark, str(tmp_path))
        await_all(monitor.start(*streams, None))
        return monitor

    uploads = [upload(1), upload(2, minute=1), upload(3, minute=50)]
    monitor = process_batch(
        "a", receipt_uploads=uploads, extractor_replies=[reply(9, "stray", 2)]
    )
    assert monitor.outcomes().isEmpty()
    replies = [reply(2, None, 6), reply(4, "ahead of its upload", 60.5)]
    monitor = process_batch(
        "b", receipt_uploads=[upload(5, minute=8 * 60)], extractor_replies=replies
    )
    assert to_sorted_tuples(monitor.outcomes()) == [(2, "failed", 300_000)]
    assert to_sorted_tuples(monitor.waiting(), "upload_id") == [(1,), (3,), (5,)]
    assert to_sorted_tuples(
        monitor.overdue(NOON + timedelta(minutes=54)), "upload_id"
    ) == [(1,)]
    monitor = process_batch(
        "c", receipt_uploads=[upload(4, minute=60)], extractor_replies=replies
    )
    assert to_sorted_tuples(monitor.outcomes()) == [
        (2, "failed", 300_000),
        (4, "answered", 30_000),
    ]


def test_long_session_has_constant_cost_per_batch(
    spark, tmp_path, configure, monkeypatch
):
    def read_and_count(versioned_table, where=None):
        df = original_read(versioned_table, where)
        rows_read.append(df.count())
        return df

    configure("spark.sql.shuffle.partitions", 2)
    original_read = VersionedTable.read
    rows_read = []
    n_batches = 30
    monkeypatch.setattr(VersionedTable, "read", read_and_count)
    stream = stream_inbox(spark, f"{tmp_path}/inbox", TABLE_SCHEMAS["receipt_uploads"])
    sessions = UploadSessions(spark, str(tmp_path))
    queries = sessions.start(stream, "10 milliseconds")
    try:
        for batch in range(n_batches):
            rows = [
                upload(50 * batch + n, b"%d" % (25 * batch + n), 10 * batch)
                for n in range(50)
            ]
            write_to_inbox(
                table(spark, "receipt_uploads", rows).coalesce(1),
                f"{tmp_path}/inbox",
                str(batch),
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert rows_read == [0] + [1] * (n_batches - 1)
    assert to_sorted_tuples(sessions.read(), "uploads", "distinct_files") == [
        (1500, 775)
    ]
    assert (
        len(list(tmp_path.glob("sessions/0*")))
        < 10
        > len(list(tmp_path.glob("file_slots/0*")))
    )


def test_late_upload_merges_two_sessions(spark, tmp_path, either_way):
    batches = [
        [
            upload(1, b"a", 0),
            upload(2, b"a", 60),
            upload(3, None, 90.01),
            upload(4, b"b", -99),
        ],
        [],
        [upload(5, b"bc", 30), upload(6, b"a", -30), upload(7, b"a", 75, user_id=None)],
    ]
    for batch, rows in enumerate(batches):
        write_to_inbox(
            table(spark, "receipt_uploads", rows), f"{tmp_path}/inbox", str(batch)
        )
        stream = stream_inbox(
            spark, f"{tmp_path}/inbox", TABLE_SCHEMAS["receipt_uploads"]
        )
        sessions = UploadSessions(spark, str(tmp_path))
        await_all(sessions.start(stream, None))
    actual = [row[3:] for row in to_sorted_tuples(sessions.read())]
    assert actual == [(1, 1, 1), (4, 2, 5), (1, 0, 0)]


@pytest.mark.parametrize(("mode", "expected"), [("latest", 1.0), ("cumulative", 4.5)])
def test_gold_modes_preserve_totals_after_idle_restart(
    spark, tmp_path, send, mode, expected
):
    for messages in (
        [message(1, line("Pan", "3.5"))],
        [message(2, line("Pan", "1"))],
        [],
    ):
        await_all(layers.start_gold(send(*messages), f"{tmp_path}/gold", None, mode))
    assert to_sorted_tuples(read_gold(spark, f"{tmp_path}/gold"), "total_spent") == [
        (expected,)
    ]


@pytest.mark.parametrize(("max_lateness", "expected"), [(None, 2), ("1 day", 1)])
def test_late_data_is_dropped_only_with_max_lateness(
    spark, tmp_path, send, max_lateness, expected
):
    for offset, days in enumerate([0, 9, 0]):
        job = WindowedSpend(spark, f"{tmp_path}/windows", max_lateness=max_lateness)
        await_all(
            job.start(send(message(offset, sent_at=NOON + timedelta(days=days))), None)
        )
    assert (
        dict(to_sorted_tuples(job.read(), "window_start", "tickets"))[NOON] == expected
    )


def test_multi_batch_run_retains_only_latest_gold_version(spark, tmp_path, send):
    for offset in range(4):
        send(message(offset, line("Pan", "1")))
    throttled_stream = FolderTopic(
        f"{tmp_path}/topic", {"maxFilesPerTrigger": "2"}
    ).subscribe(spark)
    await_all(layers.start_gold(throttled_stream, f"{tmp_path}/gold", None))
    all_files = map(str, (tmp_path / "gold").rglob("*.parquet"))
    assert to_sorted_tuples(spark.read.parquet(*all_files), "total_spent") == [(4.0,)]


def test_unknown_gold_mode_is_rejected(tmp_path, send):
    with pytest.raises(ValueError, match="gold mode"):
        layers.start_gold(send(), f"{tmp_path}/gold", None, "weekly")


def test_duplicate_from_lagging_partition_is_dropped(spark, tmp_path, send):
    for offset in (9, 2):
        stream = send(message(offset))
        await_all(layers.start_deduplicated_silver(stream, f"{tmp_path}/silver", None))
    silver = read_silver(spark, f"{tmp_path}/silver", with_origin=True)
    assert to_sorted_tuples(silver, "msg_offset") == [(9,)]


def test_running_stream_partitions_new_messages_by_month(spark, tmp_path, send):
    query = layers.start_silver(
        send(), f"{tmp_path}/silver", "100 milliseconds", by_month=True
    )
    try:
        send(message(1), message(2, date=None))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/silver"), "month") == [
        (None,),
        ("2025-01",),
    ]


def test_existing_table_without_checkpoint_fails_fast(spark, tmp_path, send):
    prices = VersionedTable(spark, f"{tmp_path}/prices", "supermarket string")
    prices.replace(prices.read(), mark=41)
    with pytest.raises(ValueError, match="no checkpoint"):
        LatestPrices(spark, prices.path).start(send(), None)
    assert not spark.streams.active


def test_silver_stream_rejects_externally_written_table(spark, tmp_path, send):
    table(spark, "silver_tickets", [{}]).write.parquet(f"{tmp_path}/silver")
    with pytest.raises(ValueError, match="no checkpoint"):
        layers.start_silver(send(), f"{tmp_path}/silver", None)
    assert read_silver(spark, f"{tmp_path}/silver").count() == 1


def test_gold_failure_stops_all_queries(spark, tmp_path, send, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr("tillroll.streaming.queries.store", raise_disk_full)
    start_time = time.monotonic()
    with pytest.raises(StreamingQueryException, match="disk full"):
        layers.process_tickets(
            send(message(1)), f"{tmp_path}/silver", f"{tmp_path}/gold"
        )
    assert not spark.streams.active and time.monotonic() - start_time < 60


def test_alerts_are_written_exactly_once_despite_crash_before_price_upsert(
    spark, tmp_path, send, monkeypatch
):
    def run(*prices):
        stream = send(
            *(message(offset, line("Pan", price)) for offset, price in prices)
        )
        job = PriceDropAlerts(spark, str(tmp_path))
        await_all(job.start(stream, None))
        return to_sorted_tuples(job.read(), "msg_offset", "previous_price", "price")

    run((1, "10"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(VersionedTable, "upsert")
        run((2, "9"), (3, "8.11"))
    assert run((4, "7")) == [(2, 10.0, 9.0), (4, 8.11, 7.0)]


def test_frequent_products_stay_within_error_bounds_at_low_capacity(
    spark, tmp_path, send
):
    rng = Random(5)
    exact_counts = Counter()
    capacity = 40
    for batch in range(3):
        names = [f"P{int(rng.paretovariate(0.5))}" for _ in range(1500)] + [
            f"new {batch}"
        ] * 300
        exact_counts.update(names)
        job = FrequentProducts(spark, f"{tmp_path}/summary", capacity)
        await_all(job.start(send(message(batch, *map(line, names), line(None))), None))

    total = exact_counts.total()
    max_error = exact_counts.total() / capacity
    assert len(job.summary.read().first().counters) <= capacity < len(exact_counts)
    estimates = {
        name: (lines, all_lines) for name, lines, all_lines in job.read(0.025).collect()
    }
    assert {
        name for name in exact_counts if exact_counts[name] >= 0.025 * total + max_error
    } <= estimates.keys()
    for name, (lines, all_lines) in estimates.items():
        assert all_lines == total
        assert (
            max(0.025 * total, exact_counts[name] - max_error)
            <= lines
            <= exact_counts[name]
        )
