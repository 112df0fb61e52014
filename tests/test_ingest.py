"""Tests for ingestion with a caller-supplied converter and models.

Each test image is a file signature followed by text, which the fake model returns as its reply.
This exercises routing, error handling and call counts, but not real image extraction.
"""

import json
import re
import uuid
from dataclasses import replace

import pytest
from pyspark.errors import PythonException, StreamingQueryException

from tests.builders import HEIC, JPEG, WEBP, table, to_sorted_tuples, upload
from tests.comparison import assert_matches_sql
from tillroll.jobs.ingest import (
    STATUS_SCHEMA,
    Models,
    archive_uploads,
    extract_tickets,
    ingest,
)
from tillroll.models.codec import pillow_converter
from tillroll.models.hosted import hosted_categorizer, hosted_extractor
from tillroll.operators.images import IDENTITY_CONVERTER, normalize_images
from tillroll.plans.ingestion import receipts_to_gold
from tillroll.plans.sql import load_statement
from tillroll.sources.layers import read_silver
from tillroll.sources.plain import load
from tillroll.sources.tables import write_to_inbox, stream_inbox
from tillroll.sources.topics import FolderTopic
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.queries import await_all
from tillroll.streaming.uploads import UploadIngest

TICKET = {
    "supermarket": "Sol",
    "total": "2,99",
    "items": [
        {"name": "Pera", "category": "Carne"},
        None,
        {"name": "Pera"},
        {"name": "Tornillo"},
    ],
}
READABLE_IMAGE = JPEG + json.dumps(TICKET).encode()
UPLOADS = [
    upload(1, READABLE_IMAGE),
    upload(2, HEIC + b'{"total": 10.0}', filename="b.HEIC"),
    upload(3, READABLE_IMAGE, filename="c.pdf"),
    upload(4, b"plain text"),
    upload(5, WEBP + b"damaged"),
    upload(6, JPEG + b"crash"),
    upload(7, JPEG + b"{}"),
    upload(8, None),
]


class ModelCallRecorder:
    """Fake models that write a marker file per call so tests can count invocations."""

    def __init__(self, folder) -> None:
        folder.mkdir()
        self._folder = folder

        def record_call(call_type: str) -> None:
            (folder / f"{call_type}-{uuid.uuid4()}").touch()

        def convert(content: bytes) -> bytes:
            record_call("convert")
            if content.endswith(b"damaged"):
                raise ValueError("cannot decode")
            return JPEG + content[12:]

        def call_model(prompt: str, image: bytes | None = None) -> str:
            record_call("categorize" if image is None else "extract")
            if image is None and "Pera" in prompt:
                return " Fruta\n"
            if image is None or image.endswith(b"crash"):
                raise TimeoutError("no answer")
            return image.removeprefix(JPEG).decode()

        self.models = Models(
            convert,
            hosted_extractor(lambda: call_model, threads=2),
            hosted_categorizer(lambda: call_model),
        )

    def counts(self) -> list[int]:
        call_types = ("convert", "extract", "categorize")
        return [
            len(list(self._folder.glob(f"{call_type}-*"))) for call_type in call_types
        ]


@pytest.fixture
def calls(tmp_path) -> ModelCallRecorder:
    return ModelCallRecorder(tmp_path / "calls")


@pytest.fixture
def uploads(spark):
    return table(spark, "receipt_uploads", UPLOADS)


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(f"{tmp_path}/topic")


def test_every_upload_gets_a_status_with_minimal_model_calls(
    spark, tmp_path, uploads, topic, calls, either_way
):
    statuses_df = ingest(uploads, str(tmp_path), topic, calls.models)
    assert to_sorted_tuples(statuses_df, "upload_id", "status", "failure") == [
        (1, "published", None),
        (2, "published", None),
        (3, "bad_extension", None),
        (4, "bad_image", None),
        (5, "bad_image", "ValueError: cannot decode"),
        (6, "no_reply", "TimeoutError: no answer"),
        (7, "bad_reply", None),
        (8, "bad_image", None),
    ]
    assert calls.counts() == [2, 4, 2]
    rejected_df = VersionedTable(spark, f"{tmp_path}/rejected", STATUS_SCHEMA).read()
    assert to_sorted_tuples(rejected_df) == to_sorted_tuples(statuses_df)[2:]

    first, second = topic.read(spark).orderBy("msg_offset").collect()
    assert first.msg_key == "ticket" and json.loads(first.value)["total"] == "2,99"
    categories = [line["category"] for line in json.loads(first.value)["items"]]
    assert categories == ["Fruta", "Otros", "Fruta", "Otros"]
    assert json.loads(second.value) == {"items": [], "total": "10.0"}


def test_rerun_processes_only_new_uploads(spark, tmp_path, uploads, topic, calls):
    ingest(uploads, str(tmp_path), topic, calls.models)
    all_uploads_df = table(
        spark, "receipt_uploads", [*UPLOADS, upload(0, JPEG + b'{"total": 1}')]
    )
    assert ingest(all_uploads_df, str(tmp_path), topic, calls.models).count() == 9
    assert to_sorted_tuples(topic.read(spark), "msg_offset") == [(0,), (1,), (2,)]
    assert calls.counts() == [2, 5, 2]


@pytest.mark.parametrize("sent_before_failing", [False, True])
def test_interrupted_run_resumes_without_extracting_or_publishing_twice(
    spark, tmp_path, uploads, topic, calls, sent_before_failing
):
    class FailingTopic:
        def publish(self, messages, label):
            if sent_before_failing:
                topic.publish(messages, label)
            raise ConnectionError

    with pytest.raises(ConnectionError):
        ingest(uploads, str(tmp_path), FailingTopic(), calls.models)
    assert ingest(uploads, str(tmp_path), topic, calls.models).count() == 8
    assert to_sorted_tuples(topic.read(spark), "msg_offset") == [(1,), (2,)]
    assert calls.counts()[:2] == [2, 4]


def test_model_connection_error_fails_job_without_rejecting_uploads(
    tmp_path, uploads, topic, calls
):
    def connect_without_credentials():
        raise PermissionError("no credentials")

    unauthenticated_models = replace(
        calls.models, extractor=hosted_extractor(connect_without_credentials)
    )
    with pytest.raises(PythonException, match="no credentials"):
        ingest(uploads, str(tmp_path), topic, unauthenticated_models)
    statuses_df = ingest(uploads, str(tmp_path), topic, calls.models)
    assert statuses_df.filter("status = 'published'").count() == 2


def test_reply_with_unpaired_surrogate_is_stored(tmp_path, uploads):
    extractor = hosted_extractor(
        lambda: lambda prompt, image: '{"total": 1} ' + chr(0xD83D)
    )
    tickets_df = extract_tickets(uploads, str(tmp_path), IDENTITY_CONVERTER, extractor)
    assert set(to_sorted_tuples(tickets_df, "extracted", "total")) == {(True, 1.0)}


def test_extraction_writes_typed_nested_tickets(tmp_path, uploads, calls):
    tickets_df = extract_tickets(
        uploads, str(tmp_path), calls.models.converter, calls.models.extractor
    )
    assert to_sorted_tuples(
        tickets_df, "upload_id", "extracted", "total", "items.name"
    ) == [
        (1, True, None, ["Pera", None, "Pera", "Tornillo"]),
        (2, True, 10.0, None),
        (5, False, None, None),
        (6, False, None, None),
        (7, False, None, None),
    ]
    assert (5, "ValueError: cannot decode") in to_sorted_tuples(
        tickets_df, "upload_id", "failure"
    )
    assert calls.counts() == [2, 4, 0]


def test_converter_is_called_only_for_formats_needing_conversion(uploads, calls):
    normalized_df = normalize_images(uploads, calls.models.converter)
    rows = to_sorted_tuples(
        normalized_df, "upload_id", "action", "image", "conversion_error"
    )
    assert rows[:5] == [
        (1, "keep", READABLE_IMAGE, None),
        (2, "convert", JPEG + b'{"total": 10.0}', None),
        (3, "keep", READABLE_IMAGE, None),
        (4, "reject", None, None),
        (5, "convert", None, "ValueError: cannot decode"),
    ]
    assert calls.counts() == [2, 0, 0]


@pytest.mark.parametrize("converter", [pillow_converter(), lambda content: "not bytes"])
def test_conversion_failures_are_isolated_per_row(uploads, converter):
    normalized_df = normalize_images(uploads, converter)
    failed_df = normalized_df.filter("conversion_error IS NOT NULL OR codec_missing")
    assert to_sorted_tuples(failed_df, "upload_id", "image") == [(2, None), (5, None)]


def test_missing_codec_is_not_recorded_as_conversion_error(tmp_path, uploads, calls):
    def convert(content: bytes) -> bytes:
        raise ModuleNotFoundError("no codec")

    unconverted_df = normalize_images(uploads, convert).filter("action = 'convert'")
    assert set(
        to_sorted_tuples(unconverted_df, "codec_missing", "conversion_error")
    ) == {(True, None)}
    with pytest.raises(Exception, match="codec is missing"):
        extract_tickets(uploads, str(tmp_path), convert, calls.models.extractor)
    tickets_df = extract_tickets(
        uploads, str(tmp_path), calls.models.converter, calls.models.extractor
    )
    assert (2, True) in to_sorted_tuples(tickets_df, "upload_id", "extracted")


def test_identity_converter_avoids_python_udf(uploads):
    plan = (
        normalize_images(uploads, IDENTITY_CONVERTER)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Python" not in plan.toString()


def test_upload_stream_does_not_shuffle_image_bytes(
    spark, tmp_path, uploads, no_shortcuts
):
    plans = []
    models = Models.recorded(table(spark, "extractor_replies", []))

    def capture_plan_and_extract(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return models.extractor(df)

    write_to_inbox(uploads, f"{tmp_path}/inbox", "first")
    stream_df = stream_inbox(spark, f"{tmp_path}/inbox", uploads.schema)
    job = UploadIngest(spark, f"{tmp_path}/my tables")
    await_all(
        job.start(stream_df, replace(models, extractor=capture_plan_and_extract), None)
    )
    (plan,) = plans
    assert "content" in plan and not re.search(r"\bExchange|InMemoryRelation", plan)
    assert to_sorted_tuples(job.raw_replies.read(), "upload_id") == [
        (1,),
        (2,),
        (5,),
        (6,),
        (7,),
    ]
    expected_files = to_sorted_tuples(
        uploads.dropna(subset="content"), "upload_id", "content"
    )
    assert to_sorted_tuples(job.archive(), "upload_id", "content") == expected_files


def test_archive_accepts_arbitrary_bytes_and_is_idempotent(spark, tmp_path):
    rows = [
        upload(
            1, b"plain text", meta='{"test": true, "user_id": "claimed", "test": 2}'
        ),
        upload(2, b"plain text", meta='{"cut": "of', user_id=None),
        upload(3, b""),
        upload(4, None),
    ]
    for _ in range(2):
        archive_df = archive_uploads(
            table(spark, "receipt_uploads", rows), str(tmp_path)
        )
    first, second, third = archive_df.orderBy("upload_id").collect()
    assert (
        first.content == b"plain text"
        and first.image_id == second.image_id != third.image_id
    )
    assert (first.metadata, second.metadata) == ({"test": "2", "user_id": "1"}, {})
    assert to_sorted_tuples(
        load(spark, f"{tmp_path}/without_content"), "upload_id"
    ) == [(4,)]


def test_upload_stream_deduplicates_files_before_extraction(spark, tmp_path, calls):
    batches = [
        [
            upload(1, READABLE_IMAGE, filename="a.pdf"),
            upload(3, READABLE_IMAGE),
            upload(2, READABLE_IMAGE),
        ],
        [
            upload(4, READABLE_IMAGE, user_id=9),
            upload(5, JPEG + b"crash"),
            upload(6, JPEG + b"crash"),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        batch_df = table(spark, "receipt_uploads", rows)
        write_to_inbox(batch_df, f"{tmp_path}/inbox", str(batch_id))
        job = UploadIngest(spark, str(tmp_path))
        stream_df = stream_inbox(spark, f"{tmp_path}/inbox", batch_df.schema)
        await_all(job.start(stream_df, calls.models, None))

    assert to_sorted_tuples(
        job.statuses.read(), "upload_id", "status", "duplicate_of"
    ) == [
        (1, "rejected", None),
        (2, "extracted", None),
        (3, "duplicate", 2),
        (4, "duplicate", 2),
        (5, "failed", None),
        (6, "duplicate", 5),
    ]
    assert to_sorted_tuples(job.tickets.read(), "upload_id", "supermarket") == [
        (2, "Sol")
    ]
    assert calls.counts() == [0, 2, 0]


def test_batch_replayed_after_crash_is_not_extracted_again(
    spark, tmp_path, topic, calls
):
    class UnreachableTopic:
        def publish(self, messages, label):
            raise ConnectionError

    batch_df = table(spark, "receipt_uploads", [upload(1, READABLE_IMAGE)])
    write_to_inbox(batch_df, f"{tmp_path}/inbox", "first")
    stream_df = stream_inbox(spark, f"{tmp_path}/inbox", batch_df.schema)

    def run_ingest(output_topic) -> None:
        await_all(
            UploadIngest(spark, str(tmp_path)).start(
                stream_df, calls.models, None, output_topic
            )
        )

    with pytest.raises(StreamingQueryException):
        run_ingest(UnreachableTopic())
    run_ingest(topic)
    assert (
        to_sorted_tuples(topic.read(spark), "msg_offset") == [(1,)]
        and calls.counts()[1] == 1
    )


def test_end_to_end_pipeline_is_idempotent(spark, tmp_path, sample_dir):
    data_dir = sample_dir("sf0.001")
    for _ in range(2):
        gold_df = receipts_to_gold(spark, data_dir, str(tmp_path))
    assert_matches_sql(gold_df, load_statement("receipts_to_gold"), data_dir)
    offsets = to_sorted_tuples(
        read_silver(spark, f"{tmp_path}/silver", with_origin=True), "msg_offset"
    )
    assert offsets and len(offsets) == len(set(offsets))
