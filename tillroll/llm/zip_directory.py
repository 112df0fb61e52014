"""Locate ZIP and ZIP64 members by reading only directory records and headers."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    signature: bytes
    layout: struct.Struct


# Record layouts from the ZIP specification (APPNOTE 4.3). Unused fields are skipped.
_EOCD = _RecordFormat(b"PK\x05\x06", struct.Struct("<10xHIIH"))
_ZIP64_EOCD_LOCATOR = _RecordFormat(b"PK\x06\x07", struct.Struct("<8xQ4x"))
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", struct.Struct("<32xQQQ"))
_CENTRAL_HEADER = _RecordFormat(b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI"))
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", struct.Struct("<26xHH"))
_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF


class CorruptArchiveError(ValueError):
    """Raised when an archive cannot be read completely."""


class Member(NamedTuple):
    """A ZIP member stored as ``size`` bytes at offset ``start``, with compression ``method``."""

    name: str
    method: int
    start: int
    size: int


def members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the archive's members in central directory order."""
    count, size, start = _locate_central_directory(file)
    directory, offset = file.read_at(size, start), 0
    for _ in range(count):
        flags, method, compressed_size, file_size, *lengths, header_offset = _unpack(
            _CENTRAL_HEADER, directory, offset
        )
        name_start = offset + _CENTRAL_HEADER.layout.size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset], extra
        )
        # The local header has its own extra field, so it must be read to find the data offset.
        header = file.read_at(_LOCAL_HEADER.layout.size, header_offset)
        header_size = len(header) + sum(_unpack(_LOCAL_HEADER, header))
        yield Member(name, method, header_offset + header_size, compressed_size)
        offset = name_start + sum(lengths)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the directory's entry count, size and offset, using the ZIP64 record if present."""
    locator_size = _ZIP64_EOCD_LOCATOR.layout.size
    tail_size = min(file.size(), locator_size + _EOCD.layout.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    offset = len(tail)
    while (offset := tail.rfind(_EOCD.signature, 0, offset)) >= 0:
        # The signature can also appear in a comment. Only the real record's comment ends at EOF.
        comment_length = len(tail) - offset - _EOCD.layout.size
        if comment_length < 0 or _unpack(_EOCD, tail, offset)[3] != comment_length:
            continue
        if offset < locator_size or not tail.startswith(
            _ZIP64_EOCD_LOCATOR.signature, offset - locator_size
        ):
            return _unpack(_EOCD, tail, offset)[:3]
        (zip64_offset,) = _unpack(_ZIP64_EOCD_LOCATOR, tail, offset - locator_size)
        return _unpack(_ZIP64_EOCD, file.read_at(_ZIP64_EOCD.layout.size, zip64_offset))
    raise CorruptArchiveError("there is no end of a central directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field."""
    offset = 0
    n_overflows = values.count(_IN_ZIP64_EXTRA)
    while n_overflows and offset + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{n_overflows}Q", extra, offset + 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        offset += 4 + length
    return values


def _unpack(record: _RecordFormat, data: bytes, offset: int = 0) -> tuple[int, ...]:
    if (
        not data.startswith(record.signature, offset)
        or len(data) < offset + record.layout.size
    ):
        raise CorruptArchiveError(
            f"the record {record.signature!r} is missing or cut off"
        )
    return record.layout.unpack_from(data, offset)
