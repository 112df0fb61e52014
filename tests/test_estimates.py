"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest

from tests.builders import line, stored, table, to_sorted_tuples
from tests.comparison import run_sql
from tillroll.operators import line_spend, quality
from tillroll.plans import spending, streams
from tillroll.plans.sql import with_typed_tables
from tillroll.sources.tables import DataFolder


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_dir, awkward_dir) -> str:
    return sample_dir("sf0.1") if request.param == "sample" else awkward_dir


def run_reference_query(query: str, data_dir: str) -> list[tuple]:
    return run_sql(with_typed_tables(query), data_dir).fetchall()


def test_approx_distinct_products_within_error_bound(spark, data_dir):
    query = """
        SELECT supermarket, coalesce(month, 'all'), count(*), count(DISTINCT product_name)
        FROM silver_lines
        WHERE supermarket IS NOT NULL AND month IS NOT NULL AND product_name IS NOT NULL
        GROUP BY supermarket, ROLLUP (month)
    """
    estimates = to_sorted_tuples(spending.approx_distinct_products(spark, data_dir))
    for estimate, exact in zip(
        estimates, sorted(run_reference_query(query, data_dir)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    silver_df = table(
        spark, "silver_tickets", [stored(*(line(f"P{n}") for n in range(50_000)))]
    )
    sketches_df = line_spend.product_sketches(silver_df)
    assert len(sketches_df.first().sketch) < 17_000
    assert line_spend.estimate_distinct_products(
        sketches_df
    ).first().products == pytest.approx(50_000, rel=0.03)


def test_approx_ticket_quantiles_within_rank_error_bound(spark, data_dir):
    query = """
        SELECT supermarket, list(total ORDER BY total) FROM silver_tickets
        WHERE supermarket IS NOT NULL AND isfinite(total) GROUP BY ALL
    """
    totals = dict(run_reference_query(query, data_dir))
    rows = spending.approx_ticket_quantiles(spark, data_dir).collect()
    assert {row.supermarket: row.tickets for row in rows} == {
        k: len(v) for k, v in totals.items()
    }
    for supermarket, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(totals[supermarket], estimate) + 1
            max_rank = bisect_right(totals[supermarket], estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_frequent_products_within_error_bound(spark, data_dir):
    query = "SELECT product_name, count(product_name) FROM message_lines GROUP BY ALL"
    exact_counts = dict(run_reference_query(query, data_dir))
    total = sum(exact_counts.values())
    rows = streams.approx_frequent_products(spark, data_dir).collect()
    assert {name for name in exact_counts if exact_counts[name] >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for name, estimated_count, reported_total in rows:
        assert reported_total == total and exact_counts[name] >= 0.001 * total
        assert abs(estimated_count - exact_counts[name]) <= 0.001 * total


def test_review_sample_is_complete_uniform_and_deterministic(spark, data_dir):
    query = """
        SELECT supermarket, list(msg_offset ORDER BY msg_offset) FROM messages
        WHERE document IS NOT NULL GROUP BY ALL
    """
    messages_df = DataFolder(spark, data_dir).read("ticket_messages")
    sample = to_sorted_tuples(quality.review_sample(messages_df))
    ranks = []
    for supermarket, offsets in run_reference_query(query, data_dir):
        draws = [row[1:] for row in sample if row[0] == supermarket]
        sample_size = min(5, len(offsets))
        assert [draw[:2] for draw in draws] == [
            (n + 1, len(offsets)) for n in range(sample_size)
        ]
        indices = {offsets.index(draw[2]) for draw in draws}
        assert len(indices) == sample_size
        ranks += [(index + 0.5) / len(offsets) for index in indices if len(offsets) > 5]
    assert abs(fmean(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))
    assert to_sorted_tuples(quality.review_sample(messages_df.repartition(3))) == sample
    assert to_sorted_tuples(quality.review_sample(messages_df, seed=1)) != sample
