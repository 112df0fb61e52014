"""Plans for the full dashboard refresh and for its individual charts and table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.folders import make_work_folder
from tillroll.jobs.serving import refresh_dashboard
from tillroll.operators import dashboard
from tillroll.sources.tables import DataFolder

# Default month selection for the monthly chart.
PRESET_MONTHS = (
    "2019-01",
    "2023-03",
    "2023-12",
    *(f"2024-{month:02d}" for month in range(1, 10)),
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Write all dashboard tables and return the data points for the three charts."""
    silver_path = DataFolder(spark, data_dir).path_of("silver_tickets")
    out_dir = out_dir or make_work_folder(spark, "dashboard")
    return refresh_dashboard(spark, silver_path, out_dir, months).chart_points()


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months that can be selected, oldest first."""
    silver = _read_silver(spark, data_dir, parsing=False)
    return dashboard.tickets_per_month(silver).select("month", "position")


def month_filter(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = PRESET_MONTHS
) -> DataFrame:
    """Return tickets dated in the selected months; ``None`` selects all months."""
    return dashboard.filter_by_months(
        _read_silver(spark, data_dir, parsing=False), months
    )


def tickets_per_month(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = PRESET_MONTHS
) -> DataFrame:
    """Count tickets per selected month for the monthly chart; ``None`` selects all months."""
    return dashboard.tickets_per_month(
        _read_silver(spark, data_dir, parsing=False), months
    )


def spend_by_supermarket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ticket totals for the supermarket chart and report the foreign-currency portion."""
    return dashboard.spend_by_supermarket(_read_silver(spark, data_dir, parsing=False))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items per category."""
    return dashboard.category_counts(_read_silver(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked line item counts and shares per category for the category chart."""
    return dashboard.category_share(_read_silver(spark, data_dir))


def display_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's ticket table, with line items and taxes formatted for display."""
    return dashboard.display_table(_read_silver(spark, data_dir))


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which silver columns are entirely blank, overall and per supermarket."""
    return dashboard.column_usage(_read_silver(spark, data_dir, parsing=False))


def _read_silver(spark: SparkSession, data_dir: str, parsing: bool = True) -> DataFrame:
    return DataFolder(spark, data_dir).read("silver_tickets", parsing)
