"""Tests for web archive round trips and compatibility with the standard library's ZIP reader.

All pages, URLs and corrupt files are synthetic test data.
"""

import base64
import gzip
import hashlib
import io
import json
import shutil
import zipfile
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.builders import to_sorted_tuples
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    pages,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm.queries import archived_pages
from tillroll.llm.web_archives import describe_records, read_archives, write_archives
from tillroll.llm.zip_directory import CorruptArchiveError, members

EXTERNAL_WARC_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://example.com/\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def compute_payload_digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def write_external_wacz(
    output_dir, index_name="index.cdx", warc_method=zipfile.ZIP_STORED, offset=0
):
    entry = {
        "filename": "a.warc",
        "offset": str(offset),
        "length": str(len(EXTERNAL_WARC_RECORD)),
    }
    index = f"!meta 0 {{}}\ncom,example)/ 20250101000000 {json.dumps(entry)}\n".encode()
    with zipfile.ZipFile(
        output_dir / f"{index_name}.wacz", "w", zipfile.ZIP_DEFLATED
    ) as archive:
        archive.writestr("archive/a.warc", EXTERNAL_WARC_RECORD, warc_method)
        archive.writestr(
            f"indexes/{index_name}",
            gzip.compress(index) if "gz" in index_name else index,
        )


def test_edge_case_pages_round_trip(spark, tmp_path, either_way):
    rng = Random(1)
    warc_like_html = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (n, f"https://example.com/{n}", generate_prose(rng, n)) for n in range(10, 70)
    ]
    rows += [
        (1, None, None),
        (2, "", ""),
        (4, "a b\r\nWARC-Type: x", warc_like_html),
        (3, "ü", warc_like_html),
    ]
    rows += [
        (None, "x", warc_like_html),
        (None, "y", "alone"),
        (5, "long", generate_prose(rng, 200_000)),
    ]
    rows += [(6, "tie", "hot")] * 2 + [(n, "copy", "hot") for n in range(100, 140)]
    archive_dir = f"{tmp_path}/web archives"
    write_archives(
        with_conflicting_columns(pages(spark, rows)).coalesce(2),
        archive_dir,
        records_per_archive=40,
    )
    records_df = read_archives(spark, archive_dir, range_bytes=700)

    def build_expected_record(page_id, url, html) -> tuple:
        matching_ids = (
            key
            for key, _, other_html in rows
            if (other_html or "") == (html or "") and key is not None
        )
        canonical_id = min(matching_ids, default=None)
        payload = (html or "").encode()
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        return (
            page_id,
            url,
            *type_and_ref,
            compute_payload_digest(html),
            payload if canonical_id == page_id else None,
        )

    assert_same_rows(
        records_df.collect(), [build_expected_record(*row) for row in rows]
    )
    sizes = describe_records(records_df).select("page_id", "payload_bytes").collect()
    assert_same_rows(
        sizes, [(key, len((html or "").encode())) for key, _, html in rows]
    )


def test_archives_use_standard_format_and_failed_task_output_is_ignored(
    spark, tmp_path
):
    rows = [(1, "http://b.example/", "ab"), (2, "http://a.example/", "ab")]
    write_archives(pages(spark, rows).coalesce(1), str(tmp_path), min_revisit_bytes=3)
    (path,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None
        assert (
            gzip.decompress(archive.read("archive/data.warc.gz")).count(
                b"Type: response"
            )
            == 2
        )
        assert archive.read("indexes/index.cdxj").startswith(b"example,a)/ ")
    shutil.copy(path, tmp_path / "part-of-a-lost-task.wacz")
    assert to_sorted_tuples(read_archives(spark, str(tmp_path)), "page_id") == [
        (1,),
        (2,),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), str(tmp_path))


def test_reads_archives_from_external_writers(spark, tmp_path):
    for index_name in ("index.cdx", "index.cdx.gz"):
        write_external_wacz(tmp_path, index_name)
    record = (
        None,
        "http://example.com/",
        "resource",
        None,
        compute_payload_digest("hello"),
        b"hello",
    )
    assert to_sorted_tuples(read_archives(spark, str(tmp_path))) == [record] * 2


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"warc_method": zipfile.ZIP_DEFLATED}, "is compressed"),
        ({"index_name": "notes.txt"}, "no CDXJ index"),
        ({"offset": 9}, "points outside"),
    ],
)
def test_invalid_archive_raises_instead_of_dropping_records(
    spark, tmp_path, fault, message
):
    write_external_wacz(tmp_path, **fault)
    with pytest.raises(PythonException, match=message):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 150, 0])
def test_locates_members_in_zip_and_zip64_files(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"a": b"x" * 100, "é/b": b"PK\x05\x06" * 50, "c": b""}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"PK\x05\x06 is how the last record of a ZIP file starts"
        for name, content in contents.items():
            archive.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == (zip64_from < 1000)
    entries = members(pa.BufferReader(data))
    assert {
        entry.name: data[entry.start : entry.start + entry.size] for entry in entries
    } == contents
    with pytest.raises(CorruptArchiveError):
        list(members(pa.BufferReader(data[:-1])))


def test_handles_empty_input(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path))
    assert describe_records(read_archives(spark, str(tmp_path))).collect() == []


def test_archives_sample_pages_with_duplicates_as_revisits(spark, sample_dir):
    canonical_ids, expected = {}, []
    for page_id, html in sorted(
        read_sample_rows(sample_dir("sf0.01"), "pages", "page_id", "html")
    ):
        canonical_id = canonical_ids.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, len(html.encode()), compute_payload_digest(html), *type_and_ref)
        )
    assert to_sorted_tuples(archived_pages(spark, sample_dir("sf0.01"))) == expected
