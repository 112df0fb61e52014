"""A Parquet table with atomic, idempotent writes.

Appending to a Parquet directory duplicates rows if a micro-batch is replayed. Here each write is
committed as a subdirectory with a single rename. The directory name encodes its version range and
its *mark*, an increasing number such as a batch id. Writes at or below the table's high-water mark
are skipped. Only one writer at a time is supported. For overwrite-only tables, see
:mod:`tillroll.sources.plain`.
"""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct, xxhash64

from tillroll.folders import Folder, made_in_this_run, make_unique_name
from tillroll.scaling.joins import Lookup
from tillroll.settings import BROADCAST_BYTES
from tillroll.sources.plain import load
from tillroll.sources.tables import write_to_inbox, empty_table, scanned_bytes

# Tiered compaction: marked writes are merged in groups of this size at each tier, so the directory
# count grows logarithmically with the batch count. In tables without keys, groups larger than
# _MAX_MERGED_BYTES are not compacted.
MERGE_FAN_IN = 8
_MAX_MERGED_BYTES = 16 << 30

_COMMIT_NAME = re.compile(r"(\d{8,})_(\d{8,})_(-?\d+)?_(w-[0-9a-f]{32})")


class Commit(NamedTuple):
    """A directory containing the rows written in versions ``first`` through ``version``."""

    version: int
    first: int
    mark: int | None
    token: str

    @property
    def name(self) -> str:
        """The commit's directory name."""
        mark = "" if self.mark is None else self.mark
        return f"{self.version:08d}_{self.first:08d}_{mark}_{self.token}"


class VersionedTable:
    """A table at ``path`` with the DDL ``schema``. With ``keys``, it has one row per key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._fields = empty_table(spark, schema).schema
        self._folder = Folder(spark, path)
        self._written: list[Commit] = []

    @property
    def mark(self) -> int | None:
        """The high-water mark: the highest mark committed so far."""
        commits = self.commits()
        return commits[-1].mark if commits else None

    def covers(self, mark: int | None) -> bool:
        """Return whether the write with this mark has already been committed."""
        high_water_mark = self.mark
        return (
            mark is not None and high_water_mark is not None and mark <= high_water_mark
        )

    def commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        active: list[Commit] = []
        for commit in sorted(self._all_commits(), key=lambda c: (-c.version, c.first)):
            if not active or commit.version < active[0].first:
                active.insert(0, commit)
        return active

    def outdated_folders(self) -> list[str]:
        """Return the paths of superseded commits. A run deletes only those it wrote itself."""
        return [f"{self.path}/{commit.name}" for commit in self._outdated()]

    def read(self, where: Column | None = None) -> DataFrame:
        """The current rows. Without commits, the path is read as plain Parquet, if it exists.

        ``where`` filters the files as they are scanned. Once it holds for a key, it must also hold
        for all the key's later rows.
        """
        commits = self.commits()
        if not commits:
            dfs = [load(self.spark, self.path, self.schema).select(*self._fields.names)]
        else:
            dfs = (
                map(self.read_commits, commits)
                if self.keys
                else [self.read_commits(*commits)]
            )
        return self._newest_per_key(
            [df if where is None else df.filter(where) for df in dfs]
        )

    def read_for(self, rows: DataFrame) -> DataFrame:
        """Read a superset of the current rows that match ``rows`` on their shared key columns.

        Large tables are filtered at scan time, so a small batch does not shuffle the whole table.
        """
        dfs = [self.read_commits(commit) for commit in self.commits()]
        if not dfs or sum(map(scanned_bytes, dfs)) <= BROADCAST_BYTES.of(self.spark):
            return self.read()
        key_hash = xxhash64(*(key for key in self.keys if key in rows.columns)).alias(
            "_key"
        )
        lookup = Lookup(rows.select(key_hash).distinct(), "_key")
        hashed = (df.select("*", key_hash) for df in dfs)
        return self._newest_per_key(
            [lookup.join(df, "left_semi").drop("_key") for df in hashed]
        )

    def read_commits(self, *commits: Commit) -> DataFrame:
        """Read the rows written by the given commits."""
        paths = [f"{self.path}/{commit.name}" for commit in commits]
        return self.spark.read.schema(self._fields).parquet(*paths)

    def read_last(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self.read_commits(self.commits()[-1])

    def replace(self, rows: DataFrame, mark: int | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._write(rows, mark, whole=True)

    def append(self, rows: DataFrame, mark: int | None = None) -> None:
        """Append rows to the table."""
        self._write(rows, mark)

    def upsert(self, rows: DataFrame, mark: int | None = None) -> None:
        """Update rows with matching keys and insert the rest. Key matching is null-safe."""
        self._write(rows, mark)

    def accumulate(
        self, rows: DataFrame, agg_exprs: Sequence[Column], mark: int
    ) -> None:
        """Aggregate ``rows`` with matching stored rows using ``agg_exprs``, then upsert them."""
        stored = self.read_for(rows).withColumn("_changed", lit(False))
        unioned = stored.unionByName(
            self._conform(rows).withColumn("_changed", lit(True))
        )
        merged = unioned.groupBy(*self.keys).agg(
            *agg_exprs, F.max("_changed").alias("_changed")
        )
        self.upsert(merged.filter("_changed"), mark)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._fields.names).to(self._fields)

    def _newest_per_key(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if len(dfs) == 1 or not self.keys:
            return reduce(DataFrame.union, dfs)
        indexed_dfs = (
            df.withColumn("_layer", lit(index)) for index, df in enumerate(dfs)
        )
        values = struct(*(name for name in self._fields.names if name not in self.keys))
        return (
            reduce(DataFrame.unionByName, indexed_dfs)
            .groupBy(*self.keys)
            .agg(max_by(values, "_layer").alias("newest"))
            .select(*self.keys, "newest.*")
            .select(*self._fields.names)
        )

    def _all_commits(self) -> list[Commit]:
        """List all commits. The list is cached after a write, since there is only one writer."""
        if self._written:
            return self._written
        matches = filter(None, map(_COMMIT_NAME.fullmatch, self._folder.names()))
        return [
            Commit(int(m[1]), int(m[2]), int(m[3]) if m[3] else None, m[4])
            for m in matches
        ]

    def _outdated(self) -> list[Commit]:
        active = self.commits()
        return [commit for commit in self._all_commits() if commit not in active]

    def _write(self, rows: DataFrame, mark: int | None, whole: bool = False) -> None:
        if self.covers(mark):
            return
        active = self.commits()
        if not active and any(name[0] not in "_." for name in self._folder.names()):
            raise ValueError(
                f"{self.path} is a plain Parquet table, whose rows this would hide"
            )
        # Delete only commits superseded before this write, so readers have one batch to finish.
        stale = [commit for commit in self._outdated() if made_in_this_run(commit.name)]
        if mark is not None and not whole:
            self._merge_equal_neighbours()
        version = active[-1].version + 1 if active else 0
        self._commit(
            rows, version, 0 if whole else version, self.mark if mark is None else mark
        )
        for commit in stale:
            self._folder.remove(commit.name)
            self._written.remove(commit)

    def _merge_equal_neighbours(self) -> None:
        while len(candidates := self.commits()[-MERGE_FAN_IN:]) == MERGE_FAN_IN:
            if len({commit.version - commit.first for commit in candidates}) > 1:
                return
            dfs = [self.read_commits(commit) for commit in candidates]
            if not self.keys and sum(map(scanned_bytes, dfs)) > _MAX_MERGED_BYTES:
                return
            merged = (
                self._newest_per_key(dfs)
                if self.keys
                else self.read_commits(*candidates)
            )
            self._commit(
                merged, candidates[-1].version, candidates[0].first, candidates[-1].mark
            )

    def _commit(
        self, rows: DataFrame, version: int, first: int, mark: int | None
    ) -> None:
        commit = Commit(version, first, mark, make_unique_name("w"))
        existing = self._all_commits()
        write_to_inbox(self._conform(rows), self.path, commit.name)
        self._written = [*existing, commit]
