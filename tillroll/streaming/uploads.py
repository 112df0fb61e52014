"""Streaming ingestion that deduplicates uploads by content to avoid repeated extraction costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    nullif,
    octet_length,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.images import digest, is_supported_image
from tillroll.jobs.ingest import (
    ARCHIVE_SCHEMA,
    RAW_REPLIES_SCHEMA,
    Models,
    ticket_messages,
)
from tillroll.operators.images import to_archive_entries, read_uploads
from tillroll.operators.replies import parse_replies
from tillroll.operators.tickets import MESSAGE_KEY, to_silver
from tillroll.scaling.joins import Lookup
from tillroll.schemas import SILVER_SCHEMA
from tillroll.sources.tables import read_parquet
from tillroll.sources.topics import Topic
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.first_seen import for_each_deduplicated_batch


class UploadIngest:
    """Stream uploads into the ``images``, ``raw_replies``, ``tickets`` and ``statuses`` tables.

    Every upload is archived before it is assigned a status: ``rejected`` if it is not a supported
    image, ``duplicate`` if an earlier accepted upload had the same bytes, and otherwise
    ``extracted`` or ``failed``.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._images_path = f"{base_path}/images"
        self.raw_replies = VersionedTable(
            spark, f"{base_path}/raw_replies", RAW_REPLIES_SCHEMA
        )
        self.tickets = VersionedTable(
            spark, f"{base_path}/tickets", f"upload_id bigint, {SILVER_SCHEMA}"
        )
        self.statuses = VersionedTable(
            spark,
            f"{base_path}/statuses",
            "upload_id bigint, status string, duplicate_of bigint, total double",
        )

    def start(
        self,
        uploads: DataFrame,
        models: Models,
        interval: str | None,
        topic: Topic | None = None,
        message_key: str | None = MESSAGE_KEY,
    ) -> list[StreamingQuery]:
        """Ingest a stream of uploads, calling the extractor only for new, supported images.

        If ``topic`` is given, the extracted tickets are also categorised and published.
        """

        def process_batch(
            new_uploads: DataFrame, uploads_with_first_id: DataFrame, batch_id: int
        ) -> None:
            # A replayed batch reuses any stored replies instead of calling the extractor again.
            self.raw_replies.append(
                read_uploads(new_uploads, models.converter, models.extractor), batch_id
            )
            valid_replies = parse_replies(self.raw_replies.read_last()).filter(
                "outcome = 'ok'"
            )
            self.tickets.append(to_silver(valid_replies, keep=["upload_id"]), batch_id)
            if topic:
                label = f"ingest-{self.raw_replies.commits()[-1].token}"
                topic.publish(
                    ticket_messages(valid_replies, models.categorizer, message_key),
                    label,
                )
            self.statuses.append(
                _build_upload_statuses(uploads_with_first_id, self.tickets.read_last()),
                batch_id,
            )

        is_supported = is_supported_image(col("filename"), col("content"))
        archive_entries = to_archive_entries(uploads, "uploaded_at").withColumn(
            "digest", when(is_supported, unhex("image_id"))
        )
        return for_each_deduplicated_batch(
            archive_entries,
            "upload_id",
            self._images_path,
            self.statuses,
            process_batch,
            interval,
        )

    def archive(self) -> DataFrame:
        """Return the original bytes, filename and metadata of every upload with non-null content."""
        return read_parquet(self._spark, self._images_path, ARCHIVE_SCHEMA).filter(
            "content IS NOT NULL"
        )

    def trace_readings(self) -> DataFrame:
        """Return each archived file's lineage: its source upload (``read_as``) and reply digest.

        Content is hashed before the joins to avoid shuffling it. ``read_as`` is null for rejected files.
        """
        content, reply = col("content"), col("reply")
        files = self.archive().select(
            "upload_id",
            "filename",
            octet_length(content).cast("bigint").alias("size_bytes"),
            digest(content).alias("sha256"),
        )
        source_upload_id = when(
            col("status") != "rejected", coalesce("duplicate_of", "upload_id")
        )
        upload_sources = self.statuses.read().select(
            "upload_id", source_upload_id.alias("read_as")
        )
        reply_digests = self.raw_replies.read().select(
            "upload_id", digest(reply.cast("binary"))
        )
        lineage = Lookup(reply_digests.toDF("read_as", "reply_sha256"), "read_as").join(
            upload_sources
        )
        return files.join(lineage, "upload_id", "left")


def _build_upload_statuses(
    uploads_with_first_id: DataFrame, tickets: DataFrame
) -> DataFrame:
    extracted = tickets.select("upload_id", "total", lit(True).alias("extracted"))
    status = (
        when(isnull("first_id"), "rejected")
        .when(col("first_id") != col("upload_id"), "duplicate")
        .when(col("extracted"), "extracted")
        .otherwise("failed")
    )
    return uploads_with_first_id.join(extracted, "upload_id", "left").withColumns(
        {"status": status, "duplicate_of": nullif("first_id", "upload_id")}
    )
