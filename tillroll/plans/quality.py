"""Data quality plans for detecting, repairing and reconciling extraction errors."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.folders import make_work_folder
from tillroll.jobs.upkeep import quarantine
from tillroll.operators import matching, quality, schema_checks
from tillroll.sources.tables import DataFolder


def quarantine_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route messages to silver or a quarantine table and return each one's validation result."""
    out_dir = out_dir or make_work_folder(spark, "validated")
    return quarantine(
        _read_messages(spark, data_dir), f"{out_dir}/silver", f"{out_dir}/quarantine"
    )


def repair_dates_and_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's date and total leniently and flag whether that changed the result.

    Spanish receipts use formats such as ``08/03/24`` and ``2,99``, which reports treat as missing.
    """
    return quality.repair_dates_and_totals(_read_messages(spark, data_dir))


def reconcile_ticket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sums of each ticket's line items and taxes against its totals.

    A mismatch usually means that the extractor skipped or misread a line.
    """
    return quality.reconcile_ticket_totals(_read_messages(spark, data_dir))


def line_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items whose quantity, unit price, discount and line price are inconsistent."""
    return quality.line_arithmetic_errors(_read_messages(spark, data_dir))


def receipt_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per month sent, bucketed by receipt age at send time.

    This shows how much late-arriving data can still change a past month's figures.
    """
    return quality.arrival_delay(_read_messages(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, uniform sample of five tickets per supermarket for manual review."""
    return quality.review_sample(_read_messages(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in messages to detect schema drift.

    The parser ignores unknown keys, so changes in model output would otherwise go unnoticed.
    """
    return schema_checks.schema_drift(_read_messages(spark, data_dir))


def check_served_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored tickets missing each field of the served listing schema."""
    return schema_checks.missing_served_fields(
        DataFolder(spark, data_dir).read("silver_tickets")
    )


def unify_supermarket_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each supermarket name variant to a canonical name, with the group's spend."""
    silver = DataFolder(spark, data_dir).read("silver_tickets", parsing=False)
    return matching.unify_supermarket_names(silver)


def unify_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product name variant to a canonical name and category."""
    return matching.unify_product_names(
        DataFolder(spark, data_dir).read("silver_tickets")
    )


def same_receipt_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each message to its physical receipt, identified by the group's first offset.

    Tickets have no ID, and two photos of the same receipt rarely yield identical extractions.
    """
    return matching.same_receipt_groups(_read_messages(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("ticket_messages")
