"""Read and write WACZ packages: ZIP files with WARC members under ``archive/`` and CDXJ indexes.

Packages are read without extraction. The ZIP directories give the member offsets, and the indexes
give the record offsets within each member. Spark distributes the resulting byte ranges, so many
tasks can read one large package in parallel. Tasks access files through ``pyarrow.fs``.
"""

import gzip
import hashlib
import io
import json
import math
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
)

from tillroll.folders import Folder, make_unique_name
from tillroll.llm import warc
from tillroll.llm.tasks import Columns, map_partitions, iter_text_batch_slices
from tillroll.llm.zip_directory import (
    DEFLATED,
    STORED,
    CorruptArchiveError,
    Member,
    members,
)
from tillroll.scaling.joins import Lookup, salted_join
from tillroll.scaling.reuse import materialize

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
    "payload binary"
)
_MANIFEST = "_manifest"
_WARC_NAME = "data.warc.gz"
_INDEX_PATH = "indexes/index.cdxj"
_PAGE_LIST_PATH = "pages/pages.jsonl"
_PAGE_LIST_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_RANGES_PER_TASK = 16


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    records_per_archive: int = 100_000,
    date: datetime | None = None,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a WARC record in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest ID becomes
    a response and its duplicates become revisits. Null IDs sort last, and rows tied for the lowest
    ID are all responses. Null ``html`` becomes an empty payload, IDs and URLs round-trip unchanged,
    and other columns are ignored. ``date`` is the record timestamp in UTC and defaults to now.

    Each task attempt writes its own files. Only those listed in the manifest, which Spark commits
    last, are part of the output, so failed or retried tasks cannot drop or duplicate records.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    payload = coalesce("html", lit("")).cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url"),
        payload,
        sha2(payload, 256),
    ).toDF("page_id", "url", "payload", "content")
    original_page = F.min(
        struct(col("page_id").isNull().alias("no_id"), "page_id", "url")
    )
    duplicates_df = (
        payloads_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(original_page.alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    write_partition = partial(
        _write_archives,
        target.url_of("part"),
        records_per_archive,
        date or datetime.now(timezone.utc),
    )
    joined_df = (
        Lookup(duplicates_df.drop("copies"), "content")
        .join(payloads_df)
        .drop("content")
    )
    map_partitions(joined_df, write_partition, "name string").write.parquet(
        f"{folder}/{_MANIFEST}"
    )


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = 2 << 20
) -> DataFrame:
    """Read all indexed records from a folder's packages into a DataFrame with ``RECORD_SCHEMA``.

    Reads the packages in the manifest, or all ``*.wacz`` files if there is no manifest. Records
    starting in the same ``range_bytes`` block are fetched in one read. Revisits have a null
    ``payload``, and records from other writers have null IDs. To prevent silent data loss, the job
    fails if a package is corrupt, has no index or uses ZIP compression for its WARC members.
    """
    parallelism = spark.sparkContext.defaultParallelism
    packages_df = _list_packages(spark, folder)
    members_df = materialize(
        map_partitions(
            packages_df.repartition(
                max(parallelism, packages_df.count() // _RANGES_PER_TASK)
            ),
            _locate_members,
            "package string, name string, method int, start bigint, size bigint",
        )
    )
    total_bytes = members_df.agg(F.sum("size")).first()[0] or 0
    n_partitions = max(
        parallelism, math.ceil(total_bytes / range_bytes / _RANGES_PER_TASK)
    )

    is_splittable = (col("method") == STORED) & ~col("name").endswith(".gz")
    split_size = when(is_splittable, lit(range_bytes)).otherwise(col("size"))
    index_ranges_df = (
        members_df.filter(col("name").startswith("indexes/") & (col("size") > 0))
        .withColumn("first", explode(sequence(lit(0), col("size") - 1, split_size)))
        .withColumn("last", when(is_splittable, col("first") + range_bytes))
        .repartition(n_partitions)
    )
    record_ranges_df = (
        map_partitions(
            index_ranges_df,
            _read_index_entries,
            "package string, name string, offset bigint, length bigint",
        )
        .groupBy("package", "name", floor(col("offset") / range_bytes))
        .agg(sort_array(collect_set(struct("offset", "length"))).alias("records"))
        .join(members_df, ["package", "name"], "left")
        .repartition(n_partitions)
    )
    return map_partitions(record_ranges_df, _read_records, RECORD_SCHEMA)


def describe_records(records: DataFrame) -> DataFrame:
    """Replace each record's ``payload`` with its size in ``payload_bytes``.

    Revisits get the size of the payload with the same digest, or null if there is no match.
    """
    metadata_df = materialize(
        records.withColumn("own", F.length("payload")).drop("payload")
    )
    sizes_df = metadata_df.groupBy("payload_digest").agg(
        F.max("own").cast("bigint").alias("payload_bytes")
    )
    return salted_join(metadata_df.drop("own"), sizes_df, ["payload_digest"], "left")


def _resolve_file_system(url: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URL, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(f"s3{url[3:]}" if url.startswith("s3a:") else url)


@contextmanager
def _open_package(url: str) -> Iterator[pa.NativeFile]:
    """Open a package for reading, adding its URL to any ``CorruptArchiveError``."""
    fs, path = _resolve_file_system(url)
    try:
        with fs.open_input_file(path) as file:
            yield file
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{url}: {error}") from error


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _write_archives(
    prefix: str, n_records: int, date: datetime, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    chunks = (
        batch[span]
        for batch in batches
        for span in iter_text_batch_slices(batch["payload"])
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for first_page in pages:
        fs, path = _resolve_file_system(f"{make_unique_name(prefix)}.wacz")
        folder, _, name = path.rpartition("/")
        fs.create_dir(folder)
        with fs.open_output_stream(path, buffer_size=1 << 20) as stream:
            _write_package(
                stream, name, chain([first_page], islice(pages, n_records - 1)), date
            )
        yield {"name": [name]}


def _write_package(
    stream: pa.NativeFile, name: str, pages: Iterable[dict], date: datetime
) -> None:
    """Stream records into a package, keeping only the index and page list in memory."""
    index_lines = []
    page_entries = [_PAGE_LIST_HEADER]
    size = 0
    digest = hashlib.sha256()
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as member:
            for page in pages:
                record, original_url = _to_warc_record(page)
                data = warc.encode_record(record, f"{name}#{size}", date, original_url)
                index_lines.append(
                    warc.format_index_line(record, date, _WARC_NAME, size, len(data))
                )
                page_entries.append(
                    {
                        "url": warc.encode_target_uri(record.url),
                        "ts": warc.timestamp(date),
                    }
                )
                member.write(data)
                digest.update(data)
                size += len(data)
        resources = [
            _build_resource_entry(f"archive/{_WARC_NAME}", digest.hexdigest(), size)
        ]
        page_lines = (f"{json.dumps(entry)}\n" for entry in page_entries)
        for path, lines in (
            (_INDEX_PATH, sorted(index_lines)),
            (_PAGE_LIST_PATH, page_lines),
        ):
            content = "".join(lines).encode()
            package.writestr(path, content)
            resources.append(
                _build_resource_entry(
                    path, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))


def _build_resource_entry(path: str, sha256: str, size: int) -> dict:
    return {
        "name": path.partition("/")[2],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _to_warc_record(page: dict) -> tuple[warc.Record, str | None]:
    """Return a page's WARC record and the URL of the original page with the same payload."""
    original_page = page["first"] or page
    digest = warc.payload_digest(page["payload"])
    if original_page["page_id"] == page["page_id"]:
        fields = ("response", None, digest, page["payload"])
    else:
        fields = ("revisit", original_page["page_id"], digest, None)
    return warc.Record(page["page_id"], page["url"], *fields), original_page["url"]


def _list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the package URLs in a ``package`` column."""
    source = Folder(spark, folder)
    if not source.holds(_MANIFEST):
        files_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.wacz")
            .load(folder)
        )
        return files_df.select(col("_metadata.file_path").alias("package"))
    manifest_df = spark.read.parquet(f"{folder}/{_MANIFEST}")
    base_url = source.url_of(_MANIFEST).removesuffix(_MANIFEST)
    return manifest_df.select(concat(lit(base_url), "name").alias("package"))


def _locate_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the locations of each package's WARC and index members."""
    for row in _iter_rows(batches):
        with _open_package(row["package"]) as file:
            all_members = list(members(file))
            archives = [
                m for m in all_members if m.name.startswith("archive/") and m.size
            ]
            indexes = [
                m
                for m in all_members
                if m.name.startswith("indexes/") and m.name.endswith(_INDEX_SUFFIXES)
            ]
            if any(m.method != STORED for m in archives):
                raise CorruptArchiveError(
                    "a WARC member is compressed, so it has no byte ranges"
                )
            if (
                archives
                and not indexes
                or any(m.method not in (STORED, DEFLATED) for m in indexes)
            ):
                raise CorruptArchiveError("there is no CDXJ index that can be read")
        if selected := archives + indexes:
            yield {
                "package": [row["package"]] * len(selected),
                **_rows_to_columns(Member._fields, selected),
            }


def _read_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for row in _iter_rows(batches):
        with _open_package(row["package"]) as file:
            lines = (
                line
                for line in _read_index_lines(file, row)
                if line.strip() and line[:1] != b"!"
            )
            entries = (
                (row["package"], f"archive/{name}", offset, length)
                for name, offset, length in map(warc.index_entry, lines)
            )
            while chunk := list(islice(entries, 10_000)):
                yield _rows_to_columns(("package", "name", "offset", "length"), chunk)


def _read_index_lines(file: pa.NativeFile, split: dict) -> Iterator[bytes]:
    """Yield the index lines that start within a split, or all lines if the index is compressed."""
    if split["last"] is None:
        with zipfile.ZipFile(file) as package, package.open(split["name"]) as member:
            yield from gzip.open(member) if split["name"].endswith(".gz") else member
        return
    offset = max(split["first"] - 1, 0)
    reader = io.BufferedReader(
        file.get_stream(split["start"] + offset, split["size"] - offset), 1 << 20
    )
    if split["first"]:
        offset += len(reader.readline())
    while offset < split["last"] and (line := reader.readline()):
        offset += len(line)
        yield line


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for row in _iter_rows(batches):
        spans = [
            (entry["offset"], entry["offset"] + entry["length"])
            for entry in row["records"]
        ]
        range_start, range_end = spans[0][0], max(end for _, end in spans)
        with _open_package(row["package"]) as file:
            if row["size"] is None or range_end > row["size"]:
                raise CorruptArchiveError(f"the index points outside {row['name']}")
            data = file.read_at(range_end - range_start, row["start"] + range_start)
            records = [
                warc.decode_record(data[start - range_start : end - range_start])
                for start, end in spans
            ]
        yield _rows_to_columns(warc.Record._fields, records)


def _rows_to_columns(names: Iterable[str], rows: Iterable[tuple]) -> Columns:
    return dict(zip(names, map(list, zip(*rows))))
