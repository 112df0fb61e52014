"""Check that each plan with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from tests.comparison import assert_matches_sql
from tillroll import plans
from tillroll.plans.sql import load_statement

PLANS = plans.catalog()
# Approximations, ML models and sampling have no exact SQL equivalent; their properties are
# tested in their own modules.
WITHOUT_SQL = {
    "approx_distinct_products",
    "approx_frequent_products",
    "approx_ticket_quantiles",
    "basket_segments",
    "category_spend_forecast",
    "learned_product_categorizer",
    "product_recommendations",
    "review_sample",
}
EQUIVALENT_PLANS = {
    "stream_silver": "silver_rows",
}
# Plans that switch execution strategy when their intermediate tables are large.
SIZE_DEPENDENT = [
    "categorize_products",
    "category_cache_upsert",
    "cheaper_alternatives",
    "enrich_items",
    "ingest_funnel_daily",
    "ingest_receipts",
    "misread_prices",
    "recategorize_silver",
    "same_receipt_groups",
    "store_basket_profile",
    "stream_categorize_lines",
    "stream_drop_resends",
    "stream_ingest_uploads",
    "stream_price_drop_alerts",
    "stream_upload_sessions",
    "unify_supermarket_names",
]
WITH_SQL = sorted(PLANS.keys() - WITHOUT_SQL)


def assert_plan_matches_sql(spark, name: str, data_dir: str) -> None:
    sql = load_statement(EQUIVALENT_PLANS.get(name, name))
    assert_matches_sql(PLANS[name](spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_without_small_table_optimizations(
    spark, awkward_dir, no_shortcuts, name
):
    assert_plan_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", ["same_receipt_groups", "spend_by_product"])
def test_matches_sql_without_ansi_mode_or_aqe(spark, awkward_dir, configure, name):
    configure("spark.sql.ansi.enabled", False)
    configure("spark.sql.adaptive.enabled", False)
    assert_plan_matches_sql(spark, name, awkward_dir)
