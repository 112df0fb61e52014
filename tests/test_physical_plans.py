"""Tests that Catalyst generates scalable physical plans."""

import re

import pytest

from tillroll import plans

PLANS = plans.catalog()


@pytest.fixture
def explain(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def get_physical_plan(name: str) -> str:
        result_df = PLANS[name](spark, sample_dir("sf0.001"))
        return result_df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


@pytest.mark.parametrize("name", ["top_products_per_supermarket", "review_sample"])
def test_window_group_limit_applies_before_shuffle(explain, name):
    assert re.search(r"WindowGroupLimit .* Partial", explain(name))
