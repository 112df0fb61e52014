"""Tests for tables, topics, image sources and the shared work folder."""

import os
import time
from contextlib import contextmanager
from datetime import datetime, timezone
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tests.builders import JPEG, PNG, message, stored, table, to_sorted_tuples
from tillroll import folders
from tillroll.folders import get_shared_folder, make_work_folder
from tillroll.operators.tickets import to_messages
from tillroll.schemas import MESSAGE_SCHEMA, SILVER_SCHEMA, TICKET_FIELDS
from tillroll.sources import versioned
from tillroll.sources.images import scan_images
from tillroll.sources.layers import read_bronze, read_gold, read_silver
from tillroll.sources.plain import load, store
from tillroll.sources.tables import DataFolder, empty_table, read_batches
from tillroll.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.queries import start_parquet_append, await_all

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA).coalesce(1)


def list_data_folders(path) -> list[str]:
    return sorted(
        entry.name[:8] for entry in path.iterdir() if entry.name[0] not in "_."
    )


@pytest.mark.parametrize("read", [read_bronze, read_silver, read_gold])
def test_missing_or_empty_layer_returns_empty_df_with_schema(spark, tmp_path, read):
    missing_df = read(spark, f"{tmp_path}/missing")
    empty_df = read(spark, str(tmp_path))
    assert missing_df.collect() == empty_df.collect() == []
    assert missing_df.dtypes == empty_df.dtypes and missing_df.columns


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(pairs(("a", 1)))
    failing_df = pairs(("b", 2)).withColumn(
        "value", raise_error("lost executor").cast("bigint")
    )
    with pytest.raises(PySparkException, match="lost executor"):
        VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(failing_df)
    assert to_sorted_tuples(
        VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read()
    ) == [("a", 1)]


def test_write_at_or_below_high_water_mark_is_skipped_after_restart(
    spark, tmp_path, pairs
):
    for key, mark in [("a", 0), ("again", 0), ("b", None), ("old", -1), ("c", 5)]:
        VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
            pairs((key, 1)), mark
        )
    reopened = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert (
        to_sorted_tuples(reopened.read(), "key") == [("a",), ("b",), ("c",)]
        and reopened.mark == 5
    )


def test_upserts_match_null_keys_and_are_compacted(
    spark, tmp_path, pairs, monkeypatch, either_way
):
    monkeypatch.setattr(versioned, "MERGE_FAN_IN", 2)
    totals = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for mark, key in enumerate("abab"):
        totals.accumulate(
            pairs((key, 1), (None, 10)), [F.sum("value").alias("value")], mark
        )
    totals.upsert(pairs(("a", None)), mark=4)
    assert to_sorted_tuples(totals.read()) == [(None, 40), ("a", None), ("b", 2)]
    assert len(totals.commits()) <= 2


@pytest.fixture
def earlier_run(monkeypatch):
    """Provide a context manager that simulates another process's run token in file names."""

    @contextmanager
    def override_run_token():
        with monkeypatch.context() as patch:
            patch.setattr(folders, "_RUN_TOKEN", "0" * 16)
            yield

    return override_run_token


def test_writer_removes_only_its_own_outdated_versions(
    spark, tmp_path, pairs, earlier_run
):
    with earlier_run():
        VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(
            pairs(("earlier run", 0))
        )
    writer = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for value in range(1, 5):
        writer.replace(pairs(("a", value)))
    assert list_data_folders(tmp_path) == ["00000000", "00000003", "00000004"]
    assert to_sorted_tuples(writer.read()) == [("a", 4)]
    outdated = [path.split("/")[-1][:8] for path in writer.outdated_folders()]
    assert outdated == ["00000000", "00000003"]


def test_version_from_another_run_is_archived_not_deleted(
    spark, tmp_path, pairs, earlier_run
):
    with earlier_run():
        store(pairs(("earlier run", 0)), str(tmp_path))
    for value in (1, 2):
        store(pairs(("a", value)), str(tmp_path))
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == [("a", 2)]
    (archived_file,) = (tmp_path / "_retired").rglob("*.parquet")
    assert to_sorted_tuples(spark.read.parquet(str(archived_file))) == [
        ("earlier run", 0)
    ]
    with pytest.raises(PermissionError):
        folders.Folder(spark, str(tmp_path)).remove("_retired")


def test_failed_overwrite_preserves_previous_version(
    spark, tmp_path, pairs, monkeypatch
):
    def fail_staged_rename(folder, name, new_name):
        if name.startswith("_edition"):
            raise OSError("disk full")
        original_rename(folder, name, new_name)

    store(pairs(("a", 1)), str(tmp_path))
    failing_df = pairs(("b", 2)).withColumn(
        "value", raise_error("lost executor").cast("bigint")
    )
    with pytest.raises(PySparkException, match="lost executor"):
        store(failing_df, str(tmp_path))
    original_rename = folders.Folder.rename
    monkeypatch.setattr(folders.Folder, "rename", fail_staged_rename)
    with pytest.raises(OSError, match="disk full"):
        store(pairs(("b", 2)), str(tmp_path))
    assert to_sorted_tuples(load(spark, str(tmp_path))) == [("a", 1)]
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_appended_batches_are_compacted(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_FAN_IN", 3)
    for batch in range(11):
        log = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
        log.append(
            spark.range(batch, batch + 1, 1, 1).selectExpr("'a' key", "id value"), batch
        )
    assert to_sorted_tuples(log.read(), "value") == [(batch,) for batch in range(11)]
    assert (
        to_sorted_tuples(log.read_last(), "value") == [(10,)]
        and len(list_data_folders(tmp_path)) == 3
    )


def test_store_can_overwrite_its_source_table(spark, tmp_path, pairs):
    source_df = store(pairs(("a", 1)), str(tmp_path))
    assert to_sorted_tuples(
        store(source_df.withColumn("value", col("value") + 1), str(tmp_path))
    ) == [("a", 2)]


def test_mixing_table_formats_is_rejected(spark, tmp_path, pairs):
    pairs(("plain", 1)).write.parquet(f"{tmp_path}/plain")
    existing_table = VersionedTable(spark, f"{tmp_path}/plain", KEY_VALUE_SCHEMA)
    with pytest.raises(ValueError, match="plain Parquet"):
        existing_table.append(pairs(("new", 2)))
    VersionedTable(spark, f"{tmp_path}/parts", KEY_VALUE_SCHEMA).append(
        pairs(("new", 2))
    )
    with pytest.raises(ValueError, match="no part of a Parquet table"):
        store(existing_table.read(), f"{tmp_path}/parts")

    (tmp_path / "sink" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="file sink"):
        store(pairs(("a", 1)), f"{tmp_path}/sink")


@pytest.mark.parametrize("schema", [None, f"msg_offset int, {SILVER_SCHEMA}"])
def test_read_batches_matches_columns_by_name_and_allows_empty_batches(
    spark, tmp_path, schema
):
    old_df = table(spark, "silver_tickets", [stored(total=1.0)])
    new_df = old_df.select(lit(7).alias("msg_offset"), *reversed(TICKET_FIELDS))
    batches = {"old": old_df, "new": new_df, "empty": old_df.limit(0)}
    for name, batch in batches.items():
        batch.write.parquet(f"{tmp_path}/{name}")
    combined_df = read_batches(
        spark, *(f"{tmp_path}/{name}" for name in batches), schema=schema
    )
    assert to_sorted_tuples(combined_df, "msg_offset", "supermarket", "total") == [
        (None, "Sol", 1),
        (7, "Sol", 1),
    ]


def test_only_medium_sized_json_table_is_repartitioned(spark, sample_dir):
    def is_repartitioned(scale_factor: str, parsing: bool = True) -> bool:
        df = DataFolder(spark, sample_dir(scale_factor)).read(
            "ticket_messages", parsing
        )
        return "Repartition" in df._jdf.queryExecution().analyzed().toString()

    assert is_repartitioned("sf0.1") == (spark.sparkContext.defaultParallelism > 1)
    assert not is_repartitioned("sf0.1", parsing=False) and not is_repartitioned(
        "sf0.001"
    )


def test_folder_topic_publish_is_idempotent_per_label(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    for offset, label in [(1, "first"), (2, "first"), (3, None), (4, None)]:
        topic.publish(table(spark, "ticket_messages", [message(offset)]), label)
    await_all(
        start_parquet_append(topic.subscribe(spark), f"{tmp_path}/copy", interval=None)
    )
    for result_df in (topic.read(spark), read_bronze(spark, f"{tmp_path}/copy")):
        assert to_sorted_tuples(result_df, "msg_offset") == [(1,), (3,), (4,)]


def test_folder_topic_assigns_missing_offsets_and_timestamps(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    for key in ("first", "second"):
        topic.publish(to_messages(table(spark, "silver_tickets", [stored()] * 5), key))
    offsets, keys, timestamps = zip(
        *to_sorted_tuples(topic.read(spark), "msg_offset", "msg_key", "sent_at")
    )
    assert (
        len(set(offsets)) == 10
        and keys == ("first",) * 5 + ("second",) * 5
        and all(timestamps)
    )


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        DataFolder(spark, str(tmp_path)).stream("receipt_uploads")


def test_kafka_topic_reads_from_earliest_offset_and_writes_key_and_value(spark):
    # The broker address is fake; mocks record the calls to the Kafka connector.
    topic = KafkaTopic("broker.invalid:9092", "tickets", {"kafka.client.id": "test"})
    options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.client.id": "test",
    }
    session, messages = Mock(), Mock()
    topic.subscribe(session)
    topic.publish(messages)

    reader = session.readStream.format
    writer = messages.select.return_value.write.format
    reader.assert_called_once_with("kafka")
    writer.assert_called_once_with("kafka")
    reader().options.assert_called_with(
        subscribe="tickets", startingOffsets="earliest", **options
    )
    writer().options.assert_called_with(topic="tickets", **options)
    published_df = empty_table(spark, MESSAGE_SCHEMA).select(
        *messages.select.call_args.args
    )
    assert published_df.columns == ["key", "value"]


def test_kafka_records_convert_to_messages_with_unique_ordered_offsets(spark):
    sent_at = datetime(2025, 3, 30, 2, 30, tzinfo=timezone.utc)
    records = spark.createDataFrame(
        [
            (b"ticket", b"{}", partition, offset, sent_at)
            for offset in (0, 1)
            for partition in (0, 9)
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages = from_kafka_records(records)
    assert messages.dtypes == empty_table(spark, MESSAGE_SCHEMA).dtypes
    offsets = [row.msg_offset for row in messages.collect()]
    assert offsets == sorted(set(offsets))
    assert set(to_sorted_tuples(messages, "sent_at", "msg_key")) == {
        (sent_at.replace(tzinfo=None), "ticket")
    }


def test_scan_images_matches_supported_extensions_case_insensitively(spark, tmp_path):
    folder = tmp_path / "images"
    (folder / "march").mkdir(parents=True)
    images = {
        "a.JPG": JPEG,
        "compra (1)+50%.jpeg": PNG,
        "march/c.Png": b"junk",
        "d.heic": JPEG,
    }
    for name, content in {
        **images,
        "e.pdf": JPEG,
        "f.jpg.tmp": JPEG,
        "jpg": JPEG,
    }.items():
        (folder / name).write_bytes(content)
    expected = sorted(
        (name.split("/")[-1], content) for name, content in images.items()
    )

    scanned_df = scan_images(spark, str(folder))
    assert to_sorted_tuples(scanned_df, "filename", "content") == expected
    await_all(
        start_parquet_append(
            scan_images(spark, str(folder), streaming=True), f"{tmp_path}/copy", None
        )
    )
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/copy")) == to_sorted_tuples(
        scanned_df
    )


def test_image_stream_includes_files_with_old_modification_time(spark, tmp_path):
    (tmp_path / "images").mkdir()
    for name, age_days in [("new.jpg", 0), ("last-year.jpg", 365)]:
        image_path = tmp_path / "images" / name
        mtime = time.time() - age_days * 86400
        image_path.write_bytes(JPEG)
        os.utime(image_path, (mtime, mtime))
        stream = scan_images(spark, f"{tmp_path}/images", streaming=True)
        await_all(start_parquet_append(stream, f"{tmp_path}/copy", None))
    assert spark.read.parquet(f"{tmp_path}/copy").count() == 2


def test_work_folder_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert make_work_folder(spark, "test").startswith(f"file:{checkpoint_dir}/test-")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
