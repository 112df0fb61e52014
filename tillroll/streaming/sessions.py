"""Sessionisation of each user's uploads, with support for out-of-order arrival.

Spark's session windows drop late rows. Counting distinct files in one would also keep every digest
of a shared account, whose session never closes, in a single state row. Instead, time is bucketed
into slots as wide as the session gap, so a slot never spans two sessions, and the state stores the
slots for each user and file. Each batch is merged into the adjacent stored sessions at a cost that
does not grow with session length.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    exists,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import utc_ntz_to_timestamp
from tillroll.functions.images import digest
from tillroll.scaling.joins import Lookup
from tillroll.scaling.reuse import materialize
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.queries import start_with_landing_table, for_each_batch

_FILE_SLOTS_SCHEMA = "user_id bigint, digest binary, slot bigint"
# When a session's start changes, its old key gets a tombstone: a row with null metrics.
_SESSIONS_SCHEMA = (
    "user_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
    "uploads bigint, distinct_files bigint, total_bytes bigint, last_slot bigint"
)
_SESSION_KEYS = ["user_id", "start"]


class UploadSessions:
    """Upload sessions of known users. Inactivity longer than ``gap`` starts a new session."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        gap: timedelta = timedelta(minutes=30),
    ) -> None:
        self._gap = gap
        self._arrivals_path = f"{base_path}/arrivals"
        self._file_slots = VersionedTable(
            spark, f"{base_path}/file_slots", _FILE_SLOTS_SCHEMA
        )
        self._sessions = VersionedTable(
            spark,
            f"{base_path}/sessions",
            _SESSIONS_SCHEMA,
            keys=["user_id", "first_at"],
        )

    def start(self, uploads: DataFrame, interval: str | None) -> list[StreamingQuery]:
        """Start the queries that update the sessions table from a stream of uploads."""

        def start_downstream(landed: DataFrame) -> StreamingQuery:
            # In a stream, current_timestamp() is the batch timestamp and is stable across replays.
            timestamped = landed.withColumn("batch", current_timestamp())
            slots_by_file = (
                timestamped.filter("digest IS NOT NULL")
                .dropDuplicates(["user_id", "digest", "slot"])
                .groupBy("user_id", "digest")
                .agg(collect_list(struct("slot", "batch")).alias("slots"))
            )
            unioned = timestamped.unionByName(slots_by_file, allowMissingColumns=True)
            return for_each_batch(
                unioned, self._sessions, self._update, interval, "update"
            )

        events = uploads.filter("user_id IS NOT NULL").select(
            "user_id",
            "uploaded_at",
            self._slot(col("uploaded_at")).alias("slot"),
            unhex(digest(col("content"))).alias("digest"),
            coalesce(octet_length("content"), lit(0)).alias("size_bytes"),
        )
        return start_with_landing_table(
            events, self._arrivals_path, start_downstream, interval
        )

    def read(self) -> DataFrame:
        """Return all sessions, including those still open."""
        return self._sessions.read().filter("uploads IS NOT NULL").drop("last_slot")

    def _slot(self, timestamp: Column) -> Column:
        micros = unix_micros(utc_ntz_to_timestamp(timestamp)).cast("decimal(20,0)")
        slot_width = self._gap // timedelta(microseconds=1)
        return ((micros - pmod(micros, lit(slot_width))) / slot_width).cast("bigint")

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        first_slot, batch_micros = batch_df.agg(
            F.min("slot"), unix_micros(F.max("batch"))
        ).first()
        if first_slot is None:
            return
        segments = materialize(
            self._pieces(batch_df.filter("slot IS NOT NULL"), first_slot)
        )

        def get_slots(is_new: bool) -> Column:
            entries = F.filter(
                "slots", lambda x: (unix_micros(x["batch"]) == batch_micros) == is_new
            )
            return entries["slot"]

        new_file_slots = batch_df.select(
            "user_id",
            "digest",
            get_slots(False).alias("earlier"),
            explode(get_slots(True)).alias("slot"),
        )
        self._file_slots.append(new_file_slots, batch_id)
        sessions = segments.groupBy(*_SESSION_KEYS, "last_slot").agg(
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in ("uploads", "total_bytes")),
        )
        changed = sessions.join(
            self._distinct_files(segments, new_file_slots), _SESSION_KEYS, "left"
        )
        updates = changed.fillna({"distinct_files": 0}).withColumnRenamed(
            "start", "first_at"
        )
        superseded = segments.filter("slot IS NULL AND first_at != start")
        tombstones = superseded.select("user_id", "first_at", "last_slot")
        self._sessions.upsert(
            updates.unionByName(tombstones, allowMissingColumns=True), batch_id
        )

    def _pieces(self, uploads: DataFrame, first_slot: int) -> DataFrame:
        """Assign a session to each segment: a slot in the batch or a stored session it affects.

        The number of segments per user is bounded by the time range, regardless of upload volume.
        """
        new_segments = uploads.groupBy("user_id", "slot").agg(
            F.min("uploaded_at").alias("first_at"),
            F.max("uploaded_at").alias("last_at"),
            count("*").alias("uploads"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        recent = self._sessions.read(where=col("last_slot") >= first_slot - 1)
        user_window = Window.partitionBy("user_id").orderBy("first_at", "slot")
        previous_end = F.max("last_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = coalesce(
            col("first_at") > previous_end + self._gap, lit(True)
        )
        session_window = Window.partitionBy(*_SESSION_KEYS)
        return (
            new_segments.unionByName(
                recent.filter("uploads IS NOT NULL"), allowMissingColumns=True
            )
            .withColumn("start", when(is_session_start, col("first_at")))
            .withColumn("start", F.max("start").over(user_window))
            .withColumns(
                {
                    "first_slot": self._slot(col("start")),
                    "last_slot": self._slot(F.max("last_at").over(session_window)),
                    "n_stored": count_if(isnull("slot")).over(session_window),
                    "n_arrived": count("slot").over(session_window),
                }
            )
            .filter("n_arrived > 0")
        )

    def _distinct_files(
        self, segments: DataFrame, new_file_slots: DataFrame
    ) -> DataFrame:
        """Count distinct files per session: the stored count plus the files new to that session.

        A full recount happens only when a late upload merges stored sessions.
        """

        def is_in_session(slot: Column) -> Column:
            return slot.between(col("first_slot"), col("last_slot"))

        def count_distinct_files(df: DataFrame) -> DataFrame:
            return df.groupBy(*_SESSION_KEYS).agg(count_distinct("digest"))

        range_cols = [*_SESSION_KEYS, "first_slot", "last_slot"]
        unmerged = segments.filter("n_stored < 2")
        merged = segments.filter("n_stored >= 2")
        batch_files = Lookup(
            unmerged.select(*range_cols, "slot"), "user_id", "slot"
        ).join(new_file_slots, "inner")
        counts = unmerged.select(*_SESSION_KEYS, "distinct_files").union(
            count_distinct_files(batch_files.filter(~exists("earlier", is_in_session)))
        )
        if (min_slot := merged.agg(F.min("first_slot")).first()[0]) is not None:
            file_slots = self._file_slots.read(where=col("slot") >= min_slot)
            user_files = Lookup(merged.select(*range_cols).distinct(), "user_id").join(
                file_slots, "inner"
            )
            counts = counts.union(
                count_distinct_files(user_files.filter(is_in_session(col("slot"))))
            )
        return counts.groupBy(*_SESSION_KEYS).agg(
            F.sum("distinct_files").alias("distinct_files")
        )
