"""Spending reports over the stored tickets."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.folders import make_work_folder
from tillroll.operators import line_spend, ticket_spend
from tillroll.sources.plain import store
from tillroll.sources.tables import DataFolder


def spend_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by spend, with their cumulative share of total spend.

    The cumulative share shows how concentrated spend is among the top products.
    """
    return line_spend.spend_by_product(_read_silver(spark, data_dir))


def spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, line item count, ticket count and share of total spend per category."""
    return line_spend.spend_by_category(_read_silver(spark, data_dir))


def spend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tickets and spend, compared with one month and with one year earlier."""
    return ticket_spend.spend_by_month(_read_silver(spark, data_dir, parsing=False))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spend cube over supermarket, category and month.

    Dashboards can drill down in this table without scanning the tickets.
    """
    return line_spend.spend_cube(_read_silver(spark, data_dir))


def rolling_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day, 30-day and month-to-date totals per supermarket and day."""
    return ticket_spend.rolling_daily_spend(
        _read_silver(spark, data_dir, parsing=False)
    )


def top_products_per_supermarket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by spend per supermarket and category."""
    return line_spend.top_products(_read_silver(spark, data_dir))


def store_basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's typical basket size and value, and its share of the chain."""
    return ticket_spend.store_basket_profile(_read_silver(spark, data_dir))


def shopping_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ticket count and mean ticket value for each hour of the week."""
    return ticket_spend.shopping_hours(_read_silver(spark, data_dir, parsing=False))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's share of tickets per month."""
    return ticket_spend.payment_mix(_read_silver(spark, data_dir, parsing=False))


def tax_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tax paid and count unparseable entries per quarter, supermarket and tax type."""
    return ticket_spend.tax_breakdown(_read_silver(spark, data_dir))


def discount_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discounted line item counts and savings per supermarket and category."""
    return line_spend.discount_savings(_read_silver(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of ticket totals per supermarket."""
    return ticket_spend.ticket_quantiles(_read_silver(spark, data_dir, parsing=False))


def approx_distinct_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct products each supermarket sold, per month and overall.

    Monthly sketches are stored so they can be merged for other periods without rescanning tickets.
    """
    sketches = line_spend.product_sketches(_read_silver(spark, data_dir))
    return line_spend.estimate_distinct_products(
        store(sketches, out_dir or make_work_folder(spark, "sketches"))
    )


def _read_silver(spark: SparkSession, data_dir: str, parsing: bool = True) -> DataFrame:
    return DataFolder(spark, data_dir).read("silver_tickets", parsing)
