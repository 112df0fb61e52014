"""Match uploads with extractor replies and flag uploads that time out.

A watermarked stream-stream join would silently drop an upload with a late event time, and would
never emit the latest uploads once the streams end. Instead, the streams are unioned and aggregated
by upload ID, so each batch updates only its own keys and either stream may lag by any amount.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import seconds_between
from tillroll.functions.images import is_supported_image
from tillroll.scaling.reuse import cached
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.queries import for_each_batch

_OUTCOMES_SCHEMA = "upload_id bigint, status string, wait_ms bigint"
_PENDING_UPLOADS_SCHEMA = "upload_id bigint, uploaded_at timestamp_ntz"


class ExtractionTimeoutMonitor:
    """Record one final outcome per accepted upload: ``answered``, ``failed`` or ``timeout``.

    A reply is on time if its timestamp is within ``limit`` after the upload's. The outcome is
    written as soon as both events arrive. Since an on-time reply may be delivered late, an upload
    with no reply is only :meth:`overdue` while the streams run, and times out at :meth:`close`.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        limit: timedelta = timedelta(minutes=5),
    ) -> None:
        self._limit = limit
        self._decided = VersionedTable(spark, f"{base_path}/outcomes", _OUTCOMES_SCHEMA)
        self._given_up = VersionedTable(
            spark, f"{base_path}/outcomes_at_close", _OUTCOMES_SCHEMA
        )
        self._came_first = VersionedTable(
            spark, f"{base_path}/ahead_of_reply", _PENDING_UPLOADS_SCHEMA
        )

    @property
    def closed(self) -> bool:
        """Whether :meth:`close` has been called for this base path."""
        return bool(self._given_up.commits())

    def start(
        self, uploads: DataFrame, replies: DataFrame, interval: str | None
    ) -> StreamingQuery:
        """Start the streaming query that matches uploads with replies."""
        if self.closed:
            raise RuntimeError(
                "this watch has been closed; start a new one in another folder"
            )
        accepted_uploads = uploads.filter(
            is_supported_image(col("filename"), col("content"))
        )
        reply_events = replies.select(
            "upload_id", "replied_at", isnotnull("reply").alias("spoke")
        )
        events = accepted_uploads.select("upload_id", "uploaded_at").unionByName(
            reply_events, allowMissingColumns=True
        )
        agg_exprs = (
            F.max(name).alias(name) for name in ("uploaded_at", "replied_at", "spoke")
        )
        upload_state = events.dropDuplicates().groupBy("upload_id").agg(*agg_exprs)
        return for_each_batch(
            upload_state, self._came_first, self._record, interval, "update"
        )

    def waiting(self) -> DataFrame:
        """Return the pending uploads, which have no outcome yet."""
        return self._came_first.read().join(self.outcomes(), "upload_id", "left_anti")

    def overdue(self, now: datetime) -> DataFrame:
        """Return the pending uploads that are past their deadline at ``now`` (UTC)."""
        deadline = col("uploaded_at") + self._limit
        return self.waiting().filter(
            deadline < lit(now.isoformat()).cast("timestamp_ntz")
        )

    def close(self) -> None:
        """Mark pending uploads as timed out. Call only after both streams have permanently ended."""
        if self._decided.mark != self._came_first.mark:
            raise RuntimeError(
                "the last batch was interrupted; run the stream again first"
            )
        if not self.closed:
            timeout_columns = {"status": lit("timeout"), "wait_ms": lit(None)}
            self._given_up.append(self.waiting().withColumns(timeout_columns))

    def outcomes(self) -> DataFrame:
        """Return the outcomes written so far. ``wait_ms`` is null for a timeout."""
        return self._decided.read().union(self._given_up.read())

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.filter("uploaded_at IS NOT NULL")) as uploads:
            has_reply = col("replied_at").isNotNull()
            self._decided.append(
                self._with_outcome(uploads.filter(has_reply)), batch_id
            )
            self._came_first.append(uploads.filter(~has_reply), batch_id)

    def _with_outcome(self, uploads: DataFrame) -> DataFrame:
        wait_seconds = seconds_between(col("uploaded_at"), col("replied_at"))
        is_on_time = wait_seconds.between(0, self._limit.total_seconds())
        status = when(is_on_time & col("spoke"), "answered").when(is_on_time, "failed")
        wait_ms = when(is_on_time, floor(wait_seconds * 1000))
        return uploads.withColumns(
            {"status": status.otherwise("timeout"), "wait_ms": wait_ms}
        )
