"""Plans for comparing prices across supermarkets and over time."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import alternatives, prices
from tillroll.sources.tables import DataFolder


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per constant-price interval for each product and supermarket."""
    return prices.price_history(DataFolder(spark, data_dir).read("silver_tickets"))


def cheapest_supermarket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range across supermarkets and the cheapest one, per product and month."""
    return prices.cheapest_supermarket(
        DataFolder(spark, data_dir).read("silver_tickets")
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per category, with a base of 100.

    Prices are compared like for like, so changes in product mix do not affect the index.
    """
    return prices.category_price_index(
        DataFolder(spark, data_dir).read("silver_tickets")
    )


def misread_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers in messages: line items at five times or a fifth of the usual price."""
    data = DataFolder(spark, data_dir)
    return prices.misread_prices(
        data.read("silver_tickets"), data.read("ticket_messages")
    )


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the most similarly named product with a lower typical price."""
    return alternatives.cheaper_alternatives(
        DataFolder(spark, data_dir).read("silver_tickets")
    )
