"""Plans for assigning, validating and correcting product categories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.folders import make_work_folder
from tillroll.jobs.category_cache import CategoryCache
from tillroll.jobs.upkeep import apply_reviews
from tillroll.operators import categorize
from tillroll.operators.enrich import enrich_messages
from tillroll.sources.tables import DataFolder


def validate_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category from each logged model call and whether the reply was valid."""
    return categorize.validate_calls(
        DataFolder(spark, data_dir).read("category_replies")
    )


def categorize_products(
    spark: SparkSession,
    data_dir: str,
    categorizer: categorize.Categorizer | None = None,
) -> DataFrame:
    """Assign a category to each distinct product name, using keyword rules by default.

    Unlike a hosted model, the rules have no per-name cost.
    """
    data = DataFolder(spark, data_dir)
    categorizer = categorizer or categorize.rule_categorizer(
        data.read("category_rules")
    )
    return categorize.categorize_products(data.read("silver_tickets"), categorizer)


def enrich_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message's nested line items with the latest category for each product name."""
    data = DataFolder(spark, data_dir)
    categories = categorize.recorded_categories(data.read("category_replies"))
    return enrich_messages(data.read("ticket_messages"), categories)


def category_cache_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Upsert model replies into the category cache in two batches and return its contents.

    A majority vote over all calls is more stable than any single reply.
    """
    calls = DataFolder(spark, data_dir).read("category_replies")
    cache = CategoryCache(spark, out_dir or make_work_folder(spark, "category-cache"))
    is_first_load = col("replied_at") < second_load_from
    cache.merge(calls.filter(is_first_load), load=1)
    cache.merge(calls.filter(~is_first_load), load=2)
    return cache.read()


def recategorize_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite silver and gold with reviewed categories; return one row per category transition."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or make_work_folder(spark, "recategorized")
    silver = data.read("silver_tickets")
    labels = data.read("product_labels")
    return apply_reviews(silver, labels, f"{out_dir}/silver", f"{out_dir}/gold")


def categorizer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of the language model's predictions against reviewed labels."""
    data = DataFolder(spark, data_dir)
    return categorize.confusion_table(
        data.read("category_replies"), data.read("product_labels")
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many products each keyword rule categorizes, and conflicts with reviews."""
    data = DataFolder(spark, data_dir)
    rules = data.read("category_rules")
    labels = data.read("product_labels")
    return categorize.rule_coverage(data.read("silver_tickets"), rules, labels)
