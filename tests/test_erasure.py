"""Tests that user erasure deletes all of a user's rows from disk or reports where any may remain."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import reply, table, to_sorted_tuples, upload
from tillroll import folders
from tillroll.jobs.erasure import ErasureIncomplete, erase_departed_users
from tillroll.sources import plain
from tillroll.sources.tables import DataFolder

CUTOFF = date(2025, 1, 1)
LAST_YEAR = -60 * 24 * 30
# User 1 is active, user 2 has no uploads since the cutoff, and user 3 never uploaded.
TABLES = {
    "receipt_uploads": [
        upload(1, minute=LAST_YEAR),
        upload(2),
        upload(3, minute=LAST_YEAR, user_id=2, filename="gone"),
        upload(4, minute=LAST_YEAR, user_id=None),
    ],
    "extractor_replies": [
        reply(1, "a"),
        reply(3, "gone"),
        reply(3, "gone"),
        reply(9, "stray"),
    ],
    "bank_movements": [
        {"movement_id": 1, "user_id": 3, "merchant": "gone"},
        *[{"movement_id": 2, "user_id": None}] * 2,
    ],
}


def write_test_tables(spark, folder) -> DataFolder:
    data_folder = DataFolder(spark, str(folder))
    for name, rows in TABLES.items():
        plain.store(table(spark, name, rows).coalesce(1), data_folder.path_of(name))
    return data_folder


def count_erased_rows_on_disk(folder) -> int:
    arrow_tables = (
        pq.ParquetFile(path).read() for path in folder.rglob("part-*.parquet")
    )
    return sum(
        "gone" in row.values()
        for arrow_table in arrow_tables
        for row in arrow_table.to_pylist()
    )


def test_erasure_reports_all_row_counts_and_is_idempotent(spark, tmp_path):
    data_folder = write_test_tables(spark, tmp_path)
    assert to_sorted_tuples(erase_departed_users(data_folder, CUTOFF)) == [
        ("bank_movements", None, False, 2, 2),
        ("bank_movements", 3, True, 1, 0),
        ("extractor_replies", None, False, 1, 1),
        ("extractor_replies", 1, False, 1, 1),
        ("extractor_replies", 2, True, 2, 0),
        ("receipt_uploads", None, False, 1, 1),
        ("receipt_uploads", 1, False, 2, 2),
        ("receipt_uploads", 2, True, 1, 0),
    ]
    assert count_erased_rows_on_disk(tmp_path) == 0
    assert (
        erase_departed_users(data_folder, CUTOFF)
        .filter("rows_before != rows_after")
        .isEmpty()
    )


def test_rerun_recovers_interrupted_swap_and_reports_leftover_folders(
    spark, tmp_path, monkeypatch
):
    def crash_after_first_rename(folder, marker, renames):
        folder.create(marker)
        folder.rename(*next(iter(renames.items())))
        patch.setattr(folders.Folder, "remove", lambda *_: None)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders, "_RUN_TOKEN", "0" * 16)
        data_folder = write_test_tables(spark, tmp_path)
        patch.setattr(plain, "_rename_all_or_none", crash_after_first_rename)
        erase_departed_users(data_folder, CUTOFF)
    with pytest.raises(OSError, match="half replaced"):
        plain.load(spark, data_folder.path_of("extractor_replies"))

    with pytest.raises(ErasureIncomplete) as exc_info:
        erase_departed_users(data_folder, CUTOFF)
    assert to_sorted_tuples(data_folder.read("extractor_replies"), "reply") == [
        ("a",),
        ("stray",),
    ]
    reported_row_count = sum(
        count_erased_rows_on_disk(tmp_path / folder)
        for folder in exc_info.value.folders
    )
    assert reported_row_count == count_erased_rows_on_disk(tmp_path) == 4
