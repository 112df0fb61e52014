"""Image format detection and validation by file extension and magic bytes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_extract, sha2, substring, when

# Allowed upload extensions, mapped to their image formats.
EXTENSION_FORMATS = {"jpg": "JPEG", "jpeg": "JPEG", "png": "PNG", "heic": "HEIC"}
# Formats that extractors accept directly; other images are converted to JPEG.
NO_CONVERSION_FORMATS = ("JPEG", "PNG")


def file_extension(filename: Column) -> Column:
    """Extract the ASCII alphanumeric extension, preserving case; empty string if there is none."""
    return regexp_extract(filename, r"\.([A-Za-z0-9]++)\z", 1)


def announced_format(filename: Column) -> Column:
    """Infer the image format from the extension, ignoring case; null if it is unsupported."""
    return coalesce(
        *(
            when(filename.rlike(rf"(?i)\.{extension}\z"), format_name)
            for extension, format_name in EXTENSION_FORMATS.items()
        )
    )


def image_format(content: Column) -> Column:
    """Detect JPEG, PNG, HEIC or WEBP from the magic bytes alone; null for any other content."""

    def has_signature(position: int, *signatures: bytes) -> Column:
        return substring(content, position, len(signatures[0])).isin(*signatures)

    return (
        when(has_signature(1, b"\xff\xd8\xff"), "JPEG")
        .when(has_signature(1, b"\x89PNG\r\n\x1a\n"), "PNG")
        .when(has_signature(5, b"ftypheic", b"ftypheix", b"ftypmif1"), "HEIC")
        .when(has_signature(1, b"RIFF") & has_signature(9, b"WEBP"), "WEBP")
    )


def rejection(filename: Column, content: Column) -> Column:
    """Return the rejection reason, ``bad_extension`` or ``bad_image``; null for a valid file."""
    extension_error = when(announced_format(filename).isNull(), "bad_extension")
    return extension_error.when(image_format(content).isNull(), "bad_image")


def is_supported_image(filename: Column, content: Column) -> Column:
    """Return whether both the file's extension and its signature are supported. Never null."""
    return rejection(filename, content).isNull()


def digest(content: Column) -> Column:
    """Return the SHA-256 hex digest, which jobs shuffle and store instead of the raw bytes."""
    return sha2(content, 256)
