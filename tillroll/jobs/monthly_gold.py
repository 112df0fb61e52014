"""Monthly gold aggregates, updated incrementally from new messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.dates import printed_month
from tillroll.operators.gold import GOLD_PATHS, combined_measures, line_spend
from tillroll.operators.tickets import parse_messages, with_doubles
from tillroll.scaling.joins import unseen
from tillroll.sources.versioned import VersionedTable

_KEYS = ("month", "supermarket", "category")
# Sums are stored as exact decimals, so any sequence of merges matches a full recompute.
_SCHEMA = (
    "month string, supermarket string, category string, "
    "total_spent decimal(38,4), num_items bigint"
)


class MonthlyGold:
    """Spend per receipt month, supermarket and category. Late receipts update their original month.

    Each batch's new offsets and spend are first logged in a single write, then applied to the
    totals. If a run is interrupted between the two steps, the next merge applies the logged entry.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._sums = VersionedTable(spark, f"{path}/sums", _SCHEMA, _KEYS)
        self._log = VersionedTable(
            spark, f"{path}/increments", f"msg_offset bigint, {_SCHEMA}"
        )

    def merged_offsets(self) -> DataFrame:
        """Return the ``msg_offset`` of every processed message."""
        return self._log.read().select("msg_offset").dropna()

    def start_from(self, silver: DataFrame) -> None:
        """Bootstrap the table from silver tickets, unless it already exists."""
        if not self._sums.commits():
            self._sums.replace(_aggregate_monthly_spend(silver))

    def merge(self, messages: DataFrame) -> None:
        """Merge a batch of messages. Batches may arrive out of order, overlap or be replayed."""
        self._catch_up()
        min_offset, max_offset = messages.agg(
            F.min("msg_offset"), F.max("msg_offset")
        ).first()
        if min_offset is None:
            return
        processed_offsets = self.merged_offsets().filter(
            col("msg_offset").between(min_offset, max_offset)
        )
        new_messages = unseen(messages, processed_offsets, "msg_offset")
        spend = _aggregate_monthly_spend(
            parse_messages(new_messages, "date", *GOLD_PATHS)
        )
        log_entry = new_messages.select("msg_offset").unionByName(
            spend, allowMissingColumns=True
        )
        self._log.append(log_entry, mark=(self._log.mark or 0) + 1)
        self._catch_up()

    def read(self) -> DataFrame:
        """Return the current monthly totals."""
        return with_doubles(self._sums.read())

    def _catch_up(self) -> None:
        if self._log.mark != self._sums.mark:
            spend = self._log.read_last().filter("msg_offset IS NULL")
            self._sums.accumulate(spend, combined_measures(), self._log.mark)


def _aggregate_monthly_spend(tickets: DataFrame) -> DataFrame:
    return line_spend(tickets.withColumn("month", printed_month(col("date"))), *_KEYS)
