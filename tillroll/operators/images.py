"""Format detection, archiving, conversion and extraction for uploaded files.

A *converter* converts image bytes to JPEG bytes, or raises an error. An ``ImportError`` indicates
a missing codec, not an invalid image.

An *extractor* takes a DataFrame with ``upload_id`` and ``image``, and returns it with ``reply``
and ``failure`` in place of ``image``. Extraction is skipped for rows whose image is null.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    isnull,
    lit,
    lower,
    map_entries,
    map_from_entries,
    octet_length,
    raise_error,
    reverse,
    struct,
    when,
)

from tillroll.functions import images
from tillroll.functions.ticket_json import decode_map
from tillroll.operators.model_calls import call_per_value
from tillroll.scaling.joins import Lookup

Converter = Callable[[bytes], bytes]
Extractor = Callable[[DataFrame], DataFrame]

# No-op converter for extractors that support HEIC and WEBP natively or never decode the image.
IDENTITY_CONVERTER: Converter = bytes


def describe_files(files: DataFrame) -> DataFrame:
    """Add each file's extension, size, detected format, and whether the extension matches it."""
    name = col("filename")
    detected = images.image_format(col("content"))
    return files.withColumns(
        {
            "extension": lower(images.file_extension(name)),
            "size_bytes": octet_length("content").cast("bigint"),
            "format": detected,
            "name_matches": coalesce(
                detected == images.announced_format(name), lit(False)
            ),
        }
    )


def to_archive_entries(uploads: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert uploads to archive rows. ``image_id`` is a content hash, stable across reruns.

    ``metadata`` holds the entries of ``meta`` (none if it is missing or malformed) and the user id.
    """
    meta = map_entries(decode_map(col("meta")))
    user = map_entries(create_map(lit("user_id"), col("user_id").cast("string")))
    merged_entries = concat(
        coalesce(meta, array()), when(isnull("user_id"), array()).otherwise(user)
    )
    # Deduplicate by key, keeping the last entry, so a non-null `user_id` overrides one in `meta`.
    unique_entries = F.filter(
        "entries",
        lambda entry, index: array_position("keys", entry["key"]) == index + 1,
    )
    return (
        uploads.withColumn("entries", reverse(merged_entries))
        .withColumn("keys", col("entries.key"))
        .select(
            "upload_id",
            images.digest(col("content")).alias("image_id"),
            "filename",
            "content",
            map_from_entries(unique_entries).alias("metadata"),
            *extra_cols,
        )
    )


def normalize_images(uploads: DataFrame, converter: Converter) -> DataFrame:
    """Replace ``content`` with an ``image`` in a format that an extractor can read.

    The format is detected from the content alone. The ``action`` is ``keep`` for JPEG and PNG,
    ``convert`` for other images and ``reject`` otherwise. Only images that need conversion leave
    the JVM, and none do with ``IDENTITY_CONVERTER``. If the converter fails, ``image`` is null,
    and either ``codec_missing`` is true or ``conversion_error`` holds the error.
    """
    content = col("content")
    fmt = col("format")
    action = col("action")
    keep = action == "keep"
    convert = action == "convert"
    failure = col("_call.failure")
    action_expr = when(fmt.isin(*images.NO_CONVERSION_FORMATS), "keep").when(
        fmt.isNotNull(), "convert"
    )
    if converter is IDENTITY_CONVERTER:
        null_failure = lit(None).cast("string").alias("failure")
        call = struct(when(convert, content).alias("result"), null_failure)
    else:
        call = call_per_value(when(convert, content), lambda: converter, bytes)
    codec_missing = coalesce(
        failure.rlike("^(Import|ModuleNotFound)Error:"), lit(False)
    )
    return (
        uploads.withColumn("format", images.image_format(content))
        .withColumn("action", action_expr.otherwise("reject"))
        .withColumn("_call", call)
        .withColumns(
            {
                "target_format": when(keep, fmt).when(convert, "JPEG"),
                "image": when(keep, content).otherwise(col("_call.result")),
                "codec_missing": codec_missing,
                "conversion_error": when(~codec_missing, failure),
            }
        )
        .drop("content", "_call")
    )


def read_uploads(
    uploads: DataFrame, converter: Converter, extractor: Extractor
) -> DataFrame:
    """Validate, convert and extract uploads in a single pass, returning one row per upload.

    Files rejected before extraction have a ``rejection`` of ``bad_extension`` or ``bad_image``.
    The rest have the extractor's raw ``reply``. ``failure`` holds any conversion or extraction
    error. A missing codec fails the job, so that valid images are not permanently rejected.
    """
    rejection = col("rejection")
    validated = uploads.withColumn(
        "rejection", images.rejection(col("filename"), col("content"))
    ).withColumn("content", when(rejection.isNull(), col("content")))
    codec_check = when(
        col("codec_missing"), raise_error("the converter's codec is missing")
    )
    prepared = normalize_images(validated, converter).withColumn(
        "rejection", coalesce(rejection, codec_check.when(isnull("image"), "bad_image"))
    )
    extracted = extractor(prepared).withColumn(
        "failure", coalesce("conversion_error", "failure")
    )
    return extracted.select(
        *uploads.drop("content").columns, "rejection", "reply", "failure"
    )


def recorded_extractor(log: DataFrame) -> Extractor:
    """Build an extractor that replays a vision model's log, to reprocess without paid calls."""
    replies = log.select(col("upload_id").alias("_id"), "reply", "failure")

    def replay(df: DataFrame) -> DataFrame:
        # Pre-filter with a semi join so that a small batch does not shuffle the whole log.
        upload_ids = Lookup(df.select(col("upload_id").alias("_id")), "_id")
        candidates = (
            upload_ids.join(replies, "left_semi") if upload_ids.is_small else replies
        )
        # Force a sort-merge join: replies compress so well that Spark's file-size estimate would
        # trigger an oversized broadcast.
        unique_replies = candidates.dropDuplicates(["_id"]).hint("merge")
        without_images = df.withColumn("_asked", col("image").isNotNull()).drop("image")
        join_condition = (col("upload_id") == col("_id")) & col("_asked")
        return without_images.join(unique_replies, join_condition, "left").drop(
            "_id", "_asked"
        )

    return replay
