"""Live aggregates over the ticket stream: windowed spend and most frequently bought products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.amounts import money, sum_or_zero
from tillroll.functions.dates import utc_ntz_to_timestamp, timestamp_to_utc_ntz
from tillroll.operators.tickets import explode_lines, parse_messages
from tillroll.scaling.reuse import cached
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.queries import for_each_batch


class WindowedSpend:
    """A table of ticket counts and spend per supermarket in sliding windows over ``sent_at``.

    By default there is no watermark, so late messages are always accepted and every window stays
    in the state store. Setting ``max_lateness``, such as ``"7 days"``, adds a watermark that
    finalises older windows and evicts their state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "1 hour",
        slide: str = "30 minutes",
        max_lateness: str | None = None,
    ) -> None:
        self._length = length
        self._slide = slide
        self._max_lateness = max_lateness
        schema = (
            "window_start timestamp_ntz, supermarket string, "
            "tickets bigint, total_spent double, bad_totals bigint"
        )
        self._table = VersionedTable(
            spark, path, schema, ["window_start", "supermarket"]
        )

    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        """Start a query that upserts the windows updated by each micro-batch."""
        tickets = parse_messages(messages, "supermarket", "total").select(
            utc_ntz_to_timestamp(col("sent_at")).alias("sent"),
            "supermarket",
            money(col("total")).alias("total"),
        )
        if self._max_lateness:
            tickets = tickets.withWatermark("sent", self._max_lateness)
        windows = (
            tickets.groupBy(window("sent", self._length, self._slide), "supermarket")
            .agg(
                count("*").alias("tickets"),
                sum_or_zero(col("total")).cast("double").alias("total_spent"),
                count_if(isnull("total")).alias("bad_totals"),
            )
            .withColumn("window_start", timestamp_to_utc_ntz(col("window.start")))
        )
        return for_each_batch(
            windows, self._table, self._table.upsert, interval, "update"
        )

    def read(self) -> DataFrame:
        """Return all windows, including those still open."""
        return self._table.read()


class FrequentProducts:
    """The most frequent product names, from a Misra-Gries summary of at most ``capacity`` counters.

    Each batch is counted exactly and merged into the summary (Agarwal et al., "Mergeable
    summaries", 2012). Over N lines, a counter never overestimates, and underestimates by at most
    N / capacity.
    """

    def __init__(self, spark: SparkSession, path: str, capacity: int = 4000) -> None:
        self._capacity = capacity
        schema = (
            "all_lines bigint, counters array<struct<product_name:string,lines:bigint>>"
        )
        self.summary = VersionedTable(spark, path, schema)

    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        """Start a query that merges each micro-batch into the summary."""
        lines = explode_lines(parse_messages(messages, "items.name"), "name")
        names = lines.select("product_name").dropna()
        return for_each_batch(names, self.summary, self._merge, interval)

    def read(self, min_share: float = 0.001) -> DataFrame:
        """Return the products whose estimated share of all lines is at least ``min_share``.

        There are no false positives, and every product with a true share of at least
        ``min_share + 1 / capacity`` is included.
        """
        counters = self.summary.read().select(inline("counters"), "all_lines")
        return counters.filter(col("lines") >= min_share * col("all_lines"))

    def _merge(self, names: DataFrame, batch_id: int) -> None:
        previous = self.summary.read()
        counts = (
            names.withColumns({"lines": lit(1), "new": lit(1)})
            .unionByName(previous.select(inline("counters")), allowMissingColumns=True)
            .groupBy("product_name")
            .agg(F.sum("lines").alias("lines"), F.sum("new").alias("new"))
        )
        with cached(counts):
            total_lines = (
                counts.select("new")
                .union(previous.select("all_lines"))
                .agg(F.sum("new"))
            )
            top_counts = counts.orderBy(desc("lines")).limit(self._capacity + 1)
            over_capacity = count("*") > self._capacity
            cutoff = top_counts.agg(
                when(over_capacity, F.min("lines")).otherwise(0)
            ).first()[0]
            counter = struct("product_name", (col("lines") - cutoff).alias("lines"))
            retained_counts = top_counts.filter(col("lines") > cutoff)
            updated = retained_counts.agg(collect_list(counter).alias("counters"))
            self.summary.replace(
                updated.withColumn("all_lines", total_lines.scalar()), batch_id
            )
