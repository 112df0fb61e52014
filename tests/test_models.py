"""Tests for trained models, using holdout data and reference computations."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import (
    NOON,
    line,
    message,
    stored,
    table,
    to_sorted_tuples,
    write_data_folder,
)
from tests.comparison import run_sql
from tillroll.models import recommendations, segments
from tillroll.plans import learning
from tillroll.plans.sql import with_typed_tables
from tillroll.schemas import CATEGORIES
from tillroll.sources.plain import load
from tillroll.sources.tables import DataFolder


def run_reference_query(query: str, data_dir: str) -> list[tuple]:
    return run_sql(with_typed_tables(query), data_dir).fetchall()


def test_classifier_is_accurate_on_holdout_names(spark, tmp_path, sample_dir):
    data_dir = sample_dir("sf0.01")
    holdout_query = """
        SELECT product_name, arg_max(category, label_id)
        FROM product_labels JOIN valid_categories ON label = category
        WHERE product_name IS NOT NULL GROUP BY ALL HAVING min(labelled_at) >= '2025-01-01'
    """
    labels = dict(run_reference_query(holdout_query, data_dir))
    rows = learning.learned_product_categorizer(
        spark, data_dir, str(tmp_path)
    ).collect()
    predictions = {
        row.product_name: row.category for row in rows if row.split == "test"
    }
    assert predictions.keys() == labels.keys()
    accuracy = sum(predictions[name] == labels[name] for name in labels) / len(labels)
    assert accuracy > 0.93
    assert ("test", len(labels), accuracy) in to_sorted_tuples(
        load(spark, f"{tmp_path}/accuracy")
    )

    assert all(row.category in CATEGORIES and 0 <= row.confidence <= 1 for row in rows)
    name_category_pairs = {(row.product_name.lower(), row.category) for row in rows}
    assert len(name_category_pairs) == len(dict(name_category_pairs))


def test_classifier_trains_only_on_reviews_before_holdout_cutoff(spark, tmp_path):
    before_cutoff = NOON - timedelta(days=99)
    reviews = [
        ("PERA", "Fruta", before_cutoff),
        ("PERA", "Carne", NOON),
        ("JABÓN", "Higiene", NOON),
    ]
    reviews += [("LOMO", "carne", before_cutoff), (None, "Carne", before_cutoff)]
    columns = ("product_name", "category", "labelled_at")
    data_dir = write_data_folder(
        tmp_path,
        product_labels=[
            {"label_id": n, **dict(zip(columns, row))} for n, row in enumerate(reviews)
        ],
        silver_tickets=[stored(line("peras", "1", "Carne"), line(""), line(None))],
    )
    predictions_df = learning.learned_product_categorizer(spark, data_dir)
    assert to_sorted_tuples(predictions_df, "product_name", "split", "category") == [
        ("", "unlabelled", "Fruta"),
        ("JABÓN", "test", "Fruta"),
        ("LOMO", "unlabelled", "Fruta"),
        ("PERA", "train", "Fruta"),
        ("peras", "unlabelled", "Fruta"),
    ]


def purchases(data_dir: str) -> tuple[dict, dict]:
    query = """
        SELECT user_id, product_name, uploaded_at >= '2025-01-01'
        FROM uploads JOIN reading_lines USING (upload_id)
        WHERE user_id IS NOT NULL AND product_name IS NOT NULL
    """
    splits = defaultdict(set), defaultdict(set)
    for user_id, name, is_holdout in run_reference_query(query, data_dir):
        splits[is_holdout][user_id].add(name)
    return splits


def assert_valid_suggestions(rows: list[tuple], train_purchases: dict) -> None:
    catalog = set().union(*train_purchases.values())
    assert {row[0] for row in rows} <= train_purchases.keys()
    for user_id, purchased in train_purchases.items():
        user_rows = [row for row in rows if row[0] == user_id]
        expected_count = min(5, len(catalog - purchased))
        assert [row[1] for row in user_rows] == list(range(1, expected_count + 1))
        assert (
            len({row[2] for row in user_rows} & (catalog - purchased)) == expected_count
        )
        scores = [row[3] for row in user_rows]
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendations_outperform_popularity_baseline(spark, tmp_path, sample_dir):
    data_dir = sample_dir("sf0.1")
    train_purchases, holdout_purchases = purchases(data_dir)
    rows = to_sorted_tuples(
        learning.product_recommendations(spark, data_dir, str(tmp_path))
    )
    assert_valid_suggestions(rows, train_purchases)

    buyer_counts = Counter(name for names in train_purchases.values() for name in names)
    popular_products = sorted(
        buyer_counts, key=lambda name: (-buyer_counts[name], name)
    )
    baseline_hits = sum(
        len(
            holdout_purchases[user_id].intersection(
                [name for name in popular_products if name not in purchased][:5]
            )
        )
        for user_id, purchased in train_purchases.items()
    )
    hits = sum(name in holdout_purchases[user_id] for user_id, _, name, _ in rows)
    assert hits > 1.5 * baseline_hits
    assert to_sorted_tuples(load(spark, f"{tmp_path}/hits")) == [
        ("most_bought", baseline_hits),
        ("tastes", hits),
    ]
    assert to_sorted_tuples(learning.product_recommendations(spark, data_dir)) == rows

    model = recommendations.load_model(spark, f"{tmp_path}/model")
    assert model.users.count() == len(train_purchases)
    names, item_factors = zip(
        *model.products.select("product_name", "tastes").collect()
    )
    item_factors = np.array(item_factors)
    for user in model.users.collect():
        candidate_mask = [name not in train_purchases[user.user_id] for name in names]
        top_scores = sorted((item_factors @ user.tastes)[candidate_mask])[:-6:-1]
        assert [row[3] for row in rows if row[0] == user.user_id] == pytest.approx(
            top_scores, rel=1e-12
        )


def test_recommends_remaining_products_to_users_with_few_candidates(
    spark, awkward_dir, either_way
):
    rows = to_sorted_tuples(learning.product_recommendations(spark, awkward_dir))
    assert rows
    assert_valid_suggestions(rows, purchases(awkward_dir)[0])


def test_recommendations_support_custom_rank_and_are_invariant_to_search_settings(
    spark, tmp_path, sample_dir, monkeypatch
):
    data_folder = DataFolder(spark, sample_dir("sf0.01"))
    tables = data_folder.read("receipt_uploads"), data_folder.read("extractor_replies")
    train_df, _ = recommendations.split_purchases(*tables, learning.HOLDOUT_FROM)
    model = recommendations.train(train_df, str(tmp_path), tastes=3)
    assert {len(user.tastes) for user in model.users.collect()} == {3}
    rows = to_sorted_tuples(recommendations.suggest(model, train_df))
    assert_valid_suggestions(rows, purchases(data_folder.path)[0])

    monkeypatch.setattr(recommendations, "_STRETCH", 7)
    monkeypatch.setattr(recommendations, "_FIRST_DEPTH", 0)
    assert to_sorted_tuples(recommendations.suggest(model, train_df)) == rows


def get_basket_category_counts(data_dir: str) -> dict[int, np.ndarray]:
    query = """
        SELECT msg_offset, list(category) FROM message_lines
        JOIN valid_categories ON label = category GROUP BY ALL
    """
    return {
        offset: np.array([labels.count(category) for category in CATEGORIES])
        for offset, labels in run_reference_query(query, data_dir)
    }


@pytest.mark.parametrize("size", ["sf0.01", None])
def test_segments_explain_category_mix_variance(
    spark, tmp_path, sample_dir, awkward_dir, size
):
    data_dir = sample_dir(size) if size else awkward_dir
    counts = get_basket_category_counts(data_dir)
    rows = to_sorted_tuples(learning.basket_segments(spark, data_dir, str(tmp_path)))
    assert [row[:2] for row in rows] == sorted(
        (offset, n.sum()) for offset, n in counts.items()
    )

    points = np.array(
        [counts[offset] / line_count for offset, line_count, _, _ in rows]
    )
    assignments = np.array([row[2] for row in rows])
    distances = np.array([row[3] for row in rows])
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(6)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[assignments], axis=1), abs=1e-7
    )
    assert (distances**2).sum() < 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    assert len(
        {(*point, segment) for point, segment in zip(points, assignments)}
    ) == len(np.unique(points, axis=0))
    for segment, ticket_count, mean_mix in load(spark, str(tmp_path)).collect():
        assert ticket_count == (assignments == segment).sum()
        assert [mean_mix[category] for category in CATEGORIES] == pytest.approx(
            centroids[segment]
        )

    repartitioned_df = (
        DataFolder(spark, data_dir).read("ticket_messages").repartition(5)
    )
    rerun_df, _ = segments.segment_tickets(segments.category_mixes(repartitioned_df))
    assert to_sorted_tuples(rerun_df, "msg_offset", "segment") == [
        (row[0], row[2]) for row in rows
    ]


@pytest.mark.parametrize("kinds", [1, 6, 7])
def test_skewed_category_mixes_yield_expected_segment_count(spark, kinds):
    common_messages = [
        message(offset, line("x", "1", "Comida")) for offset in range(100, 3100)
    ]
    rare_messages = [message(n, line("x", "1", CATEGORIES[n])) for n in range(kinds)]
    mixes_df = segments.category_mixes(
        table(spark, "ticket_messages", common_messages + rare_messages)
    )
    assignments_df, _ = segments.segment_tickets(mixes_df)
    assert assignments_df.select("segment").distinct().count() == min(kinds, 6)


@pytest.mark.parametrize("size", ["sf0.01", None])
def test_forecast_matches_numpy_least_squares_fit(spark, sample_dir, awkward_dir, size):
    data_dir = sample_dir(size) if size else awkward_dir
    start = date(2023, 1, 1)
    query = """
        SELECT category, day, sum(total_price)::DOUBLE
        FROM silver_lines JOIN valid_categories ON label = category
        WHERE total_price IS NOT NULL AND year(day) IN (2023, 2024) GROUP BY ALL
    """
    daily_spend = defaultdict(lambda: np.zeros(731))
    for category, day, amount in run_reference_query(query, data_dir):
        daily_spend[category][(day - start).days] = amount
    day_indices = np.arange(731 + 28)
    design_matrix = np.column_stack([np.eye(7)[day_indices % 7], day_indices])
    coefficients = {
        name: np.linalg.lstsq(design_matrix[:731], series)[0]
        for name, series in daily_spend.items()
    }

    rows = learning.category_spend_forecast(spark, data_dir).collect()
    horizon = {
        (name, day_index) for name in coefficients for day_index in day_indices[731:]
    }
    assert sorted((row.category, (row.day - start).days) for row in rows) == sorted(
        horizon
    )
    for category, day, forecast, trend in rows:
        expected = (
            design_matrix[(day - start).days] @ coefficients[category],
            coefficients[category][-1],
        )
        assert (forecast, trend) == pytest.approx(expected, rel=1e-8, abs=1e-9)
