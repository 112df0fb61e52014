"""Encode and decode individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import base64
import hashlib
import json
import string
import uuid
import zlib
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

from tillroll.llm.zip_directory import CorruptArchiveError

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header for values the standard headers cannot store: page IDs and the unescaped URL.
_PAGE_METADATA_HEADER = "Page-Metadata"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP = 31
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 1


class Record(NamedTuple):
    """A WARC record. Revisit records have a payload digest but no payload."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, defaulting to ``about:blank``."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def timestamp(date: datetime) -> str:
    """Format a UTC datetime as a WARC timestamp."""
    return f"{date:%Y-%m-%dT%H:%M:%SZ}"


def encode_record(
    record: Record, name: str, date: datetime, original_url: str | None
) -> bytes:
    """Encode a response or revisit as a gzip member, deriving its ID from a unique ``name``."""
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        + _HEADER_TERMINATOR
    )
    block = http_header + (record.payload or b"")
    warc_date = timestamp(date)
    metadata = {
        "page_id": record.page_id,
        "url": record.url,
        "refers_to": record.refers_to,
    }
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_target_uri(record.url),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        _PAGE_METADATA_HEADER: json.dumps(metadata),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To-Target-URI"] = encode_target_uri(original_url)
        fields["WARC-Refers-To-Date"] = warc_date
    header = "\r\n".join(
        ["WARC/1.1", *(f"{key}: {value}" for key, value in fields.items())]
    )
    return zlib.compress(
        header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        _GZIP_LEVEL,
        _GZIP,
    )


def decode_record(data: bytes) -> Record:
    """Decode a plain or gzipped record, recomputing the digest if it has a payload."""
    try:
        data = zlib.decompress(data, _GZIP) if data.startswith(_GZIP_MAGIC) else data
    except zlib.error as error:
        raise CorruptArchiveError(f"a record does not inflate: {error}") from error
    header, _, body = data.partition(_HEADER_TERMINATOR)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        key.lower(): value.strip()
        for key, _, value in (x.partition(":") for x in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdigit()
        or int(length) > len(body)
    ):
        raise CorruptArchiveError("an index line does not point to a whole WARC record")

    record_type = fields.get("warc-type", "")
    payload = body[: int(length)]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_HEADER_TERMINATOR)[2]
    if record_type == "revisit":
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        payload = None
    else:
        digest = payload_digest(payload)
    metadata = json.loads(fields.get(_PAGE_METADATA_HEADER.lower(), "{}"))
    url = metadata.get("url", fields.get("warc-target-uri"))
    return Record(
        metadata.get("page_id"),
        url,
        record_type,
        metadata.get("refers_to"),
        digest,
        payload,
    )


def format_index_line(
    record: Record, date: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ line with the record's reversed-host URL key, timestamp and location."""
    uri = encode_target_uri(record.url)
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    key = f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
    entry = {
        "url": uri,
        "mime": "warc/revisit" if record.record_type == "revisit" else "text/html",
        "status": 200,
        "digest": f"sha1:{record.payload_digest}",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{key} {date:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def index_entry(line: bytes) -> tuple[str, int, int]:
    """Parse the filename, offset and length from a CDXJ line."""
    entry = json.loads(line.split(b" ", 2)[2])
    return entry["filename"], int(entry["offset"]), int(entry["length"])
