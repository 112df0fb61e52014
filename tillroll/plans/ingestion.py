"""Plans for ingesting uploads as tickets. Logged replies are replayed unless models are given."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    map_keys,
    octet_length,
    sort_array,
    when,
)

from tillroll.folders import make_work_folder
from tillroll.functions.amounts import number
from tillroll.functions.images import digest
from tillroll.jobs.ingest import Models, archive_uploads, extract_tickets, ingest
from tillroll.models.codec import pillow_converter
from tillroll.operators import images, replies, upload_reports
from tillroll.operators.tickets import parse_messages
from tillroll.scaling.concurrency import concurrently
from tillroll.sources.layers import read_gold
from tillroll.sources.plain import store
from tillroll.sources.tables import DataFolder
from tillroll.sources.topics import FolderTopic
from tillroll.streaming.layers import process_tickets


def ingest_receipts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Models | None = None,
) -> DataFrame:
    """Ingest uploads, publish their tickets to the topic and return each file's status.

    Rows for published files also include the message's supermarket, total and item categories.
    """
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or make_work_folder(spark, "ingest")
    uploads = data.read("receipt_uploads")
    topic = FolderTopic(f"{out_dir}/topic")
    statuses = ingest(uploads, out_dir, topic, models or _load_recorded_models(data))
    published = parse_messages(
        topic.read(spark), "supermarket", "total", "items.category"
    ).select(
        col("msg_offset").alias("upload_id"),
        "supermarket",
        number(col("total")).alias("total"),
        array_join("items.category", "|").alias("categories"),
    )
    return statuses.select("upload_id", "status").join(published, "upload_id", "left")


def receipts_to_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Models | None = None,
) -> DataFrame:
    """Run end to end: archive and ingest uploads, then stream the topic to silver and gold.

    Returns the gold table. Rerunning with the same ``out_dir`` publishes only new uploads.
    """
    data, out_dir = DataFolder(spark, data_dir), out_dir or make_work_folder(
        spark, "receipts"
    )
    uploads = data.read("receipt_uploads")
    topic = FolderTopic(f"{out_dir}/topic")
    concurrently(
        spark,
        lambda: archive_uploads(uploads, f"{out_dir}/bronze"),
        lambda: ingest(
            uploads, f"{out_dir}/bronze", topic, models or _load_recorded_models(data)
        ),
    )
    process_tickets(
        topic.subscribe(spark), f"{out_dir}/silver", f"{out_dir}/gold", None, None
    )
    return read_gold(spark, f"{out_dir}/gold")


def image_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy uploads to the raw archive and return one row per stored file.

    Uploads are not validated, so the full history can be reprocessed with a better extractor.
    """
    uploads = DataFolder(spark, data_dir).read("receipt_uploads")
    return archive_uploads(
        uploads, out_dir or make_work_folder(spark, "archive")
    ).select(
        "upload_id",
        "image_id",
        "filename",
        octet_length("content").cast("bigint").alias("size_bytes"),
        digest(col("content")).alias("sha256"),
        array_join(sort_array(map_keys("metadata")), ",").alias("metadata_keys"),
    )


def image_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each upload's format from its content and check it against the file extension."""
    file_info = images.describe_files(
        DataFolder(spark, data_dir).read("receipt_uploads")
    )
    return file_info.select(
        "upload_id", "extension", "size_bytes", "format", "name_matches"
    )


def normalize_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    converter: images.Converter | None = None,
) -> DataFrame:
    """Normalize uploaded images for extraction and return the action taken for each file.

    Extractors accept JPEG and PNG, but phones also send HEIC and WEBP, often with the wrong
    file extension.
    """
    uploads = (
        DataFolder(spark, data_dir)
        .read("receipt_uploads")
        .select("upload_id", "content")
    )
    normalized = images.normalize_images(uploads, converter or pillow_converter())
    unchanged_image_hash = when(col("action") == "keep", digest(col("image")))
    return store(normalized, out_dir or make_work_folder(spark, "normalized")).select(
        "upload_id",
        "format",
        "action",
        "target_format",
        unchanged_image_hash.alias("kept_sha256"),
    )


def recover_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the JSON payload from extractor replies and return the outcome per upload.

    Models wrap their output in prose or code fences and sometimes return malformed JSON.
    """
    return replies.recover_json(DataFolder(spark, data_dir).read("extractor_replies"))


def extract_receipts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Models | None = None,
) -> DataFrame:
    """Write a typed, uncategorized ticket per accepted upload and return the header fields."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or make_work_folder(spark, "extraction")
    uploads = data.read("receipt_uploads")
    models = models or Models.recorded(data.read("extractor_replies", parsing=False))
    tickets = extract_tickets(uploads, out_dir, models.converter, models.extractor)
    counts = {"line_count": array_size("items"), "tax_count": array_size("taxes")}
    return tickets.withColumns(counts).drop("items", "taxes")


def ingest_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of accepted, answered and published uploads, and reply latency."""
    data = DataFolder(spark, data_dir)
    uploads = data.read("receipt_uploads")
    log = data.read("extractor_replies")
    return upload_reports.ingest_funnel(uploads, log)


def upload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report upload outcomes by channel and image format to show where ingestion fails."""
    data = DataFolder(spark, data_dir)
    uploads = data.read("receipt_uploads")
    log = data.read("extractor_replies", parsing=False)
    return upload_reports.outcomes_by_source(uploads, log)


def repeated_upload_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether extraction results match for each file uploaded more than once.

    Identical files should yield identical results, so this evaluates the extractor without labels.
    """
    data = DataFolder(spark, data_dir)
    uploads = data.read("receipt_uploads")
    log = data.read("extractor_replies")
    return upload_reports.repeated_uploads(uploads, log)


def _load_recorded_models(data: DataFolder) -> Models:
    extractor_log = data.read("extractor_replies", parsing=False)
    return Models.recorded(extractor_log, data.read("category_replies"))
