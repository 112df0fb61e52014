"""Tables that are overwritten in full and readable by any Parquet reader.

Spark's overwrite mode deletes a table before writing the new one. Here the new version is written
to a staging folder first, and swapped in by renames only once it is complete::

    gold/
        part-*.parquet      exactly the current rows
        _retired/           files from previous runs, which readers skip

A run deletes the superseded versions that it wrote itself. It never deletes those of other runs, so
set a retention policy on ``_retired``. A table supports only one writer at a time.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tillroll.folders import Folder, made_in_this_run, make_unique_name
from tillroll.sources.tables import read_parquet

_RETIRED = "_retired"
_EDITION = "_edition"
_SWAPPING = "_swapping"
_DATA_FILE = re.compile(r"part-.*\.parquet")


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, which may derive from it, and read it back.

    If the write fails, the previous version is kept. A folder with non-table files is rejected.
    """
    spark = rows.sparkSession
    version = make_unique_name(_EDITION)
    folder = Folder(spark, path)
    if folder.holds("_spark_metadata"):
        raise ValueError(f"{path} belongs to a streaming file sink; use another folder")
    finish_replacing(spark, path)
    old_files = list(_iter_data_files(folder))
    try:
        rows.write.partitionBy(*partition_by).parquet(f"{path}/{version}")
        _rename_all_or_none(
            folder, _SWAPPING + version, _plan_swap_renames(folder, old_files, version)
        )
    finally:
        folder.remove(version)
    if all(map(made_in_this_run, old_files)):
        folder.remove(f"{_RETIRED}/{version}")
    return spark.read.schema(rows.schema).parquet(path)


def load(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the table at ``path``. If ``schema`` is given, a missing table is read as empty."""
    if _list_swap_markers(Folder(spark, path)):
        raise OSError(
            f"{path} is half replaced; if its writer has died, call finish_replacing"
        )
    return read_parquet(spark, path, schema) if schema else spark.read.parquet(path)


def finish_replacing(spark: SparkSession, path: str) -> None:
    """Complete any swap that was interrupted by a writer crash."""
    folder = Folder(spark, path)
    for marker in _list_swap_markers(folder):
        version = marker.removeprefix(_SWAPPING)
        old_files = [file for file in _iter_data_files(folder) if version not in file]
        for name, new_name in _plan_swap_renames(folder, old_files, version).items():
            folder.rename(name, new_name)
        folder.rename(marker, f"{_RETIRED}/{marker}")


def list_stale_folders(spark: SparkSession, path: str) -> list[str]:
    """List hidden folders with files from other runs, safe to delete while no job is writing."""
    folder = Folder(spark, path)
    hidden_dirs = (
        name for name in folder.names() if name.startswith((_RETIRED, _EDITION))
    )
    return [f"{path}/{name}" for name in hidden_dirs if folder.child(name).names()]


def _list_swap_markers(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith(_SWAPPING)]


def _plan_swap_renames(
    folder: Folder, old_files: list[str], version: str
) -> dict[str, str]:
    """Return the renames that retire old files and promote staged ones with a version suffix."""
    return {file: f"{_RETIRED}/{version}/{file}" for file in old_files} | {
        f"{version}/{file}": f"{file.removesuffix('.parquet')}{version}.parquet"
        for file in _iter_data_files(folder.child(version))
    }


def _iter_data_files(folder: Folder) -> Iterator[str]:
    """Yield the relative paths of a table's data files, including those in partition folders."""
    for name in folder.names():
        if _DATA_FILE.fullmatch(name):
            yield name
        elif name.startswith(("_", ".")):
            continue
        elif "=" in name:
            yield from (
                f"{name}/{file}" for file in _iter_data_files(folder.child(name))
            )
        else:
            raise ValueError(
                f"{folder.path} holds {name}, which is no part of a Parquet table"
            )


def _rename_all_or_none(folder: Folder, marker: str, renames: dict[str, str]) -> None:
    """Apply the renames, rolling back on error. A marker lets :func:`load` detect a crash."""
    folder.create(marker)
    with ExitStack() as rollback:
        rollback.callback(folder.remove, marker)
        for name, new_name in renames.items():
            folder.rename(name, new_name)
            rollback.callback(folder.rename, new_name, name)
        rollback.pop_all()
    folder.remove(marker)
