"""Read receipt images from folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    shiftrightunsigned,
    struct,
    to_json,
    url_decode,
    xxhash64,
)

from tillroll.functions.dates import timestamp_to_utc_ntz
from tillroll.functions.images import EXTENSION_FORMATS
from tillroll.sources.tables import FILE_STREAM_OPTIONS

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _image_glob() -> str:
    """Build a case-insensitive glob for image extensions, so that other files are never opened."""
    extension_patterns = (
        "".join(f"[{letter}{letter.upper()}]" for letter in extension)
        for extension in EXTENSION_FORMATS
    )
    return "*.{" + ",".join(extension_patterns) + "}"


def scan_images(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Recursively read a folder's non-empty files with an image extension as anonymous uploads.

    ``upload_id`` is a positive hash of the file's path and content, so ids are stable across scans
    and a new photo under an existing name is a new upload. In streaming mode, however, Spark reads
    each path only once. Names that start with a dot or an underscore are skipped as hidden.
    """
    reader = (
        spark.readStream.options(**FILE_STREAM_OPTIONS) if streaming else spark.read
    )
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(pathGlobFilter=_image_glob(), recursiveFileLookup="true")
        .load(folder)
    )
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return files.select(
        shiftrightunsigned(xxhash64("path", "content"), 2).alias("upload_id"),
        lit(None).cast("bigint").alias("user_id"),
        timestamp_to_utc_ntz(col("modificationTime")).alias("uploaded_at"),
        url_decode(encoded_name).alias("filename"),
        "content",
        to_json(struct("path")).alias("meta"),
    )
