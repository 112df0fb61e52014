"""Silver maintenance jobs: validation, replay, compaction, deduplication and corrections."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from tillroll.functions.amounts import stored_money, sum_or_zero
from tillroll.functions.dates import printed_month
from tillroll.functions.images import digest
from tillroll.functions.text import nullify_missing
from tillroll.jobs.serving import rebuild_gold
from tillroll.operators.categorize import reviewed_categories
from tillroll.operators.enrich import category_transitions, recategorize
from tillroll.operators.quality import VALIDATED_PATHS, validate_messages
from tillroll.operators.tickets import (
    decode_silver,
    parse_messages,
    to_silver,
    with_doubles,
)
from tillroll.scaling.concurrency import concurrently
from tillroll.scaling.joins import Lookup
from tillroll.scaling.reuse import cached, materialize
from tillroll.schemas import TICKET_FIELDS
from tillroll.sources.layers import UNDATED, read_bronze, read_monthly_silver
from tillroll.sources.plain import store

# Tickets have no id, so these four fields form the natural key of a paper receipt.
RECEIPT_KEY = ("supermarket", "date", "time", "location")


def replay_bronze(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Overwrite silver by reparsing the raw bronze messages, without reading the topic.

    Each row includes ``value_sha256``, the digest of its source payload.
    """
    bronze = read_bronze(spark, bronze_path).withColumn(
        "value_sha256", digest(col("value"))
    )
    silver = to_silver(
        parse_messages(bronze), keep=("msg_offset", "sent_at", "value_sha256")
    )
    return store(silver, silver_path)


def quarantine(
    messages: DataFrame, silver_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid messages to silver and quarantine the rest with their payloads and reasons.

    Returns ``msg_offset``, ``accepted`` and ``reasons``, read back from the two tables.
    """
    # Two passes are cheaper than caching all parsed tickets, as the second parses few fields.
    valid = validate_messages(messages).filter("accepted")
    invalid = validate_messages(messages, *VALIDATED_PATHS).filter("NOT accepted")
    silver, quarantined = concurrently(
        messages.sparkSession,
        lambda: store(to_silver(valid, keep=("msg_offset", "sent_at")), silver_path),
        lambda: store(invalid.select(*messages.columns, "reasons"), quarantine_path),
    )
    rejections = quarantined.select(
        "msg_offset", lit(False).alias("accepted"), "reasons"
    )
    return rejections.union(silver.select("msg_offset", lit(True), lit("")))


def compact_by_month(silver: DataFrame, path: str, nested: bool = False) -> DataFrame:
    """Compact silver into monthly partitions and return the new table.

    Rebalancing writes one file for a small month and splits a large one across tasks, based on
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``. With ``nested``, JSON lists are stored as
    arrays so that reports need not parse them; values that are not valid lists become null.
    """
    month = coalesce(printed_month(col("date")), lit(UNDATED))
    by_month = silver.withColumn("month", month).hint("rebalance", "month")
    store(decode_silver(by_month) if nested else by_month, path, partition_by=["month"])
    return read_monthly_silver(silver.sparkSession, path, nested)


def deduplicate(silver: DataFrame, path: str) -> DataFrame:
    """Write the distinct tickets and return before and after statistics per supermarket."""
    total = stored_money(col("total"))
    copies = col("count")
    with cached(silver.groupBy(*TICKET_FIELDS).count()) as distinct:
        store(distinct.drop("count"), path)
        summary = distinct.groupBy("supermarket").agg(
            F.sum(copies).alias("tickets_before"),
            count("*").alias("tickets_after"),
            F.max(copies).alias("max_copies"),
            sum_or_zero(total * copies).alias("spent_before"),
            sum_or_zero(total).alias("spent_after"),
        )
        return materialize(with_doubles(summary))


def merge_tickets(
    silver: DataFrame, messages: DataFrame, merged_path: str, rejects_path: str
) -> DataFrame:
    """Upsert messages into silver by ``RECEIPT_KEY`` and return the merged table.

    The latest message per key replaces all matching silver rows (``origin`` is ``updated``) or is
    added (``inserted``); other rows are ``kept``. Messages with an incomplete key are written to
    ``rejects_path``.
    """
    key = list(RECEIPT_KEY)
    has_full_key = reduce(
        and_, (nullify_missing(col(field)).isNotNull() for field in key)
    )
    rejects = (
        parse_messages(messages, *key).filter(~has_full_key).select(*messages.columns)
    )
    incoming = to_silver(
        parse_messages(messages).filter(has_full_key), keep=["msg_offset"]
    )
    latest_row = max_by(struct(*incoming.drop(*key).columns), "msg_offset").alias(
        "last"
    )
    _, latest_tickets = concurrently(
        silver.sparkSession,
        lambda: store(rejects, rejects_path),
        lambda: materialize(
            incoming.groupBy(*key).agg(latest_row).select(*key, "last.*")
        ),
    )

    # Shuffle only silver's keys. Full rows are joined against just the few matched keys.
    matched_keys = silver.select(*key).distinct().join(latest_tickets, key, "left_semi")
    updated_keys = Lookup(matched_keys.withColumn("origin", lit("updated")), *key)
    unchanged = updated_keys.join(silver, "left_anti").withColumn("origin", lit("kept"))
    upserts = updated_keys.join(latest_tickets).fillna({"origin": "inserted"})
    return store(unchanged.unionByName(upserts, allowMissingColumns=True), merged_path)


def apply_reviews(
    silver: DataFrame, labels: DataFrame, silver_path: str, gold_path: str
) -> DataFrame:
    """Write silver with reviewed categories, rebuild gold, and return the category transitions."""
    reviewed = Lookup(reviewed_categories(labels), "product_name")
    _, transitions = concurrently(
        silver.sparkSession,
        lambda: store(recategorize(silver, reviewed), silver_path),
        lambda: materialize(category_transitions(silver, reviewed)),
    )
    rebuild_gold(silver.sparkSession, silver_path, gold_path)
    return transitions
