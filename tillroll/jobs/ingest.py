"""Ingest uploaded images and publish them to the topic as categorised tickets.

Model calls are expensive and non-deterministic, so their raw replies are persisted before any
downstream processing, and an upload with a stored reply is never sent to the model again.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tillroll.operators.categorize import (
    Categorizer,
    categorize_products,
    no_answers,
    recorded_categorizer,
)
from tillroll.operators.enrich import enrich_tickets
from tillroll.operators.images import (
    IDENTITY_CONVERTER,
    Converter,
    Extractor,
    to_archive_entries,
    read_uploads,
    recorded_extractor,
)
from tillroll.operators.replies import parse_replies, with_status
from tillroll.operators.tickets import MESSAGE_KEY, to_messages, with_numeric_amounts
from tillroll.scaling.joins import unseen
from tillroll.scaling.reuse import cached
from tillroll.schemas import TICKET_FIELDS
from tillroll.sources.plain import store
from tillroll.sources.tables import read_parquet, repartition_for_parsing
from tillroll.sources.topics import Topic
from tillroll.sources.versioned import VersionedTable

ARCHIVE_SCHEMA = (
    "upload_id bigint, image_id string, filename string, content binary, "
    "metadata map<string,string>"
)
RAW_REPLIES_SCHEMA = (
    "upload_id bigint, uploaded_at timestamp_ntz, filename string, "
    "rejection string, reply string, failure string"
)
STATUS_SCHEMA = "upload_id bigint, filename string, status string, failure string"


@dataclass(frozen=True)
class Models:
    """The caller-supplied conversion, extraction and categorisation steps."""

    converter: Converter
    extractor: Extractor
    categorizer: Categorizer = no_answers

    @classmethod
    def recorded(
        cls, extractor_log: DataFrame, category_log: DataFrame | None = None
    ) -> "Models":
        """Build models that replay logged replies. Images are unused, so conversion is skipped."""
        categorizer = (
            no_answers if category_log is None else recorded_categorizer(category_log)
        )
        return cls(IDENTITY_CONVERTER, recorded_extractor(extractor_log), categorizer)


def archive_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    """Append new uploads to the ``images`` table without validation, and return that table.

    Uploads with null content are listed in the ``without_content`` table.
    """
    spark = uploads.sparkSession
    path = f"{folder}/images"
    with_content = uploads.filter("content IS NOT NULL")
    new_uploads = unseen(
        with_content, read_parquet(spark, path, ARCHIVE_SCHEMA), "upload_id"
    )
    to_archive_entries(new_uploads).write.mode("append").parquet(path)
    without_content = uploads.filter(isnull("content")).select("upload_id", "filename")
    store(without_content, f"{folder}/without_content")
    return read_parquet(spark, path, ARCHIVE_SCHEMA)


def record_replies(
    uploads: DataFrame, folder: str, converter: Converter, extractor: Extractor
) -> VersionedTable:
    """Append a reply or a rejection to the ``raw_replies`` table for each new upload."""
    table = VersionedTable(
        uploads.sparkSession, f"{folder}/raw_replies", RAW_REPLIES_SCHEMA
    )
    table.append(
        read_uploads(unseen(uploads, table.read(), "upload_id"), converter, extractor)
    )
    return table


def extract_tickets(
    uploads: DataFrame, folder: str, converter: Converter, extractor: Extractor
) -> DataFrame:
    """Write and return the ``tickets`` table, with one typed, nested ticket per accepted upload.

    If ``extracted`` is false, image conversion failed or the reply was unusable, and all ticket
    fields are null. ``failure`` then contains the converter or extractor error, if any.
    """
    replies = repartition_for_parsing(
        record_replies(uploads, folder, converter, extractor).read()
    )
    accepted_replies = replies.filter("rejection IS NULL OR failure IS NOT NULL")
    tickets = with_numeric_amounts(parse_replies(accepted_replies)).select(
        "upload_id",
        (col("outcome") == "ok").alias("extracted"),
        "failure",
        *TICKET_FIELDS,
    )
    return store(tickets, f"{folder}/tickets")


def ingest(
    uploads: DataFrame,
    folder: str,
    topic: Topic,
    models: Models,
    key: str | None = MESSAGE_KEY,
) -> DataFrame:
    """Publish one categorised ticket per readable upload that has not been processed yet.

    Writes and returns the ``statuses`` table, which marks each upload as ``published`` or gives
    its rejection reason: ``bad_extension``, ``bad_image``, ``no_reply`` or ``bad_reply``.
    Rejected uploads are also written to the ``rejected`` table. A bad file or a failed call
    affects only its own row.
    """
    replies = record_replies(uploads, folder, models.converter, models.extractor)
    statuses = VersionedTable(uploads.sparkSession, f"{folder}/statuses", STATUS_SCHEMA)
    rejected = VersionedTable(uploads.sparkSession, f"{folder}/rejected", STATUS_SCHEMA)
    # Process this run's commit and any that an interrupted run left unpublished.
    high_water_mark = statuses.mark
    pending = [
        commit
        for commit in replies.commits()
        if high_water_mark is None or commit.version > high_water_mark
    ]
    for commit in pending:
        with cached(
            with_status(repartition_for_parsing(replies.read_commits(commit)))
        ) as parsed_replies:
            messages = ticket_messages(parsed_replies, models.categorizer, key)
            topic.publish(messages, label=f"ingest-{commit.token}")
            rejected.append(
                parsed_replies.filter("status != 'published'"), mark=commit.version
            )
            statuses.append(parsed_replies, mark=commit.version)
    return statuses.read()


def ticket_messages(
    parsed_replies: DataFrame, categorizer: Categorizer, key: str | None
) -> DataFrame:
    """Build categorised messages from valid replies, reusing each upload's ID and timestamp."""
    tickets = (
        parsed_replies.filter("outcome = 'ok'")
        .select("upload_id", "uploaded_at", *TICKET_FIELDS)
        .withColumnsRenamed({"upload_id": "msg_offset", "uploaded_at": "sent_at"})
    )
    enriched = enrich_tickets(
        tickets, categorize_products(tickets, categorizer), "msg_offset"
    )
    return to_messages(enriched, key, keep=("msg_offset", "sent_at"))
