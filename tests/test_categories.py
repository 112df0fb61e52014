"""Tests for category rules, the category cache and ticket relabeling, using synthetic replies."""

import json

from pyspark.sql.functions import lit

from tests.builders import NOON, line, stored, table, to_sorted_tuples
from tillroll.jobs.category_cache import CategoryCache
from tillroll.jobs.upkeep import apply_reviews
from tillroll.operators.categorize import (
    categorize,
    categorize_products,
    rule_categorizer,
)
from tillroll.sources.layers import read_gold, read_silver


def names(spark, *product_names):
    return spark.createDataFrame(
        [(name,) for name in product_names], "product_name string"
    )


def make_category_replies(spark, *calls):
    columns = ("call_id", "product_name", "reply")
    rows = [{**dict(zip(columns, call)), "replied_at": NOON} for call in calls]
    return table(spark, "category_replies", rows)


def test_rules_match_literally_and_rank_by_priority_then_id(spark, either_way):
    columns = ("rule_id", "keyword", "category", "priority")
    rules = [
        (1, "leche", "Higiene", None),
        (3, "LECHE", "Bebida", 5),
        (2, "leche", " Lácteos\n", 5),
        (4, "pan_", "Panadería", 1),
        (5, "%", "Bebida", 1),
        (6, "té", "Infusiones", 1),
        (7, "", "Comida", 0),
        (8, None, "Comida", 0),
    ]
    categorizer = rule_categorizer(
        table(spark, "category_rules", [dict(zip(columns, r)) for r in rules])
    )
    products_df = names(
        spark, "x" * 3000 + "Leche", "PANE", "PAN_", "0%", "TÉ", "TE", ""
    )
    assert to_sorted_tuples(
        categorize(products_df, categorizer), "product_name", "rule_id", "category"
    ) == [
        ("", None, "Otros"),
        ("0%", 5, "Bebida"),
        ("PANE", None, "Otros"),
        ("PAN_", 4, "Panadería"),
        ("TE", None, "Otros"),
        ("TÉ", 6, "Otros"),
        ("x" * 3000 + "Leche", 2, "Lácteos"),
    ]


def test_custom_categorizer_can_replace_rules(spark):
    silver_df = table(
        spark, "silver_tickets", [stored(line("Fruta"), line("Fruta"), line("?"), None)]
    )
    result_df = categorize_products(
        silver_df, lambda df: df.withColumn("reply", df.product_name)
    )
    assert to_sorted_tuples(result_df) == [("?", 1, "Otros"), ("Fruta", 2, "Fruta")]


def test_cache_merge_is_idempotent_and_cache_hits_skip_model(spark, tmp_path):
    first_df = make_category_replies(
        spark, (1, "Pera", "Verdura"), (1, "Pera", "Verdura"), (2, "Raro", "fruta")
    )
    second_df = make_category_replies(
        spark, (3, "Pera", "Fruta\n"), (4, "Pera", None), (5, "Agua", "Bebida")
    )
    for load_id, replies_df in [
        (1, first_df),
        (2, second_df),
        (2, second_df),
        (1, first_df),
    ]:
        cache = CategoryCache(spark, str(tmp_path))
        cache.merge(replies_df, load_id)
    assert to_sorted_tuples(cache.read().drop("last_call_at")) == [
        ("Agua", "Bebida", 1, 1),
        ("Pera", "Fruta", 3, 2),
        ("Raro", "Otros", 1, 0),
    ]

    cached_categorizer = cache.in_front_of(
        lambda df: df.withColumn("reply", lit("Carne"))
    )
    result_df = categorize(names(spark, "Pera", "Raro", "Nuevo"), cached_categorizer)
    assert to_sorted_tuples(result_df) == [
        ("Nuevo", "Carne"),
        ("Pera", "Fruta"),
        ("Raro", "Carne"),
    ]


def test_apply_reviews_updates_only_categories(spark, tmp_path, either_way):
    mislabeled_ticket = stored(
        line("Sal", "1", "Comida"), None, line("Pera", "2,5", "Carne"), total=3.5
    )
    unaffected_tickets = [
        stored(line("Pera", "2", "Fruta", unit="kg")),
        stored(items='[{"na'),
        stored(),
        {},
    ]
    reviews = [(1, "Verdura"), (2, "Fruta"), (3, "fruta")]
    labels = [
        {"label_id": n, "product_name": "Pera", "category": category}
        for n, category in reviews
    ]
    paths = f"{tmp_path}/silver", f"{tmp_path}/gold"
    before_df = table(
        spark,
        "silver_tickets",
        [mislabeled_ticket, mislabeled_ticket, *unaffected_tickets],
    )
    apply_reviews(before_df, table(spark, "product_labels", labels), *paths)

    after_df = read_silver(spark, paths[0])
    assert to_sorted_tuples(after_df.filter("total IS NULL")) == to_sorted_tuples(
        before_df.filter("total IS NULL")
    )
    updated_items = [
        json.loads(items)
        for (items,) in to_sorted_tuples(after_df.filter("total = 3.5"), "items")
    ]
    assert (
        updated_items
        == [[line("Sal", "1", "Comida"), None, line("Pera", "2,5", "Fruta")]] * 2
    )
    assert ("Sol", "Fruta", 2.0, 3) in to_sorted_tuples(read_gold(spark, paths[1]))
