"""Product categorisation.

A *categorizer* takes a DataFrame with one row per ``product_name`` and adds a ``reply`` column:
free text that should be a category, or null. Rule-based and log-replay categorizers are defined
here; hosted and trained models are in :mod:`tillroll.models`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    contains,
    count,
    count_if,
    explode_outer,
    isnull,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    struct,
    substring,
)

from tillroll.functions.categories import (
    category_or_fallback,
    is_category,
    parse_category,
)
from tillroll.operators.tickets import explode_lines
from tillroll.scaling.joins import Lookup

Categorizer = Callable[[DataFrame], DataFrame]

# Length of the keyword prefix used as the join key between rules and product names.
_ANCHOR_LENGTH = 3


def categorize(names: DataFrame, categorizer: Categorizer) -> DataFrame:
    """Add a valid ``category`` to distinct names, using the fallback for invalid replies."""
    replies = categorizer(names)
    return replies.withColumn("category", category_or_fallback(col("reply"))).drop(
        "reply"
    )


def categorize_products(tickets: DataFrame, categorizer: Categorizer) -> DataFrame:
    """Categorise each distinct product name once and return it with its line count."""
    lines = explode_lines(tickets, "name").filter("product_name IS NOT NULL")
    return categorize(
        lines.groupBy("product_name").agg(count("*").alias("lines")), categorizer
    )


def no_answers(names: DataFrame) -> DataFrame:
    """Add a null ``reply`` so that every name gets the fallback category."""
    return names.withColumn("reply", lit(None).cast("string"))


def rule_categorizer(rules: DataFrame) -> Categorizer:
    """Build a categorizer that applies keyword rules and adds the selected ``rule_id``.

    A rule matches if its keyword is a case-insensitive literal substring of the name. The lowest
    priority value wins (nulls last), then the lowest id. To avoid a cross join, the n-grams of
    each name are joined to keyword prefixes, so the rule table can be any size.
    """
    precedence = struct(isnull("priority"), "priority", "rule_id", "category")
    rules_by_prefix = Lookup(
        rules.filter("keyword != ''")
        .select(lower("keyword").alias("keyword"), precedence.alias("rule"))
        .withColumn("piece", substring("keyword", 1, _ANCHOR_LENGTH)),
        "piece",
    )
    prefix_lengths = rules_by_prefix.table.agg(collect_set(F.length("piece"))).first()[
        0
    ]

    def apply_rules(names: DataFrame) -> DataFrame:
        patterns = (lit(f"(?s)(?=(.{{{length}}})).") for length in prefix_lengths)
        substrings = (regexp_extract_all("lowered", pattern) for pattern in patterns)
        # The extra null join key matches no rule, which keeps unmatched names in the result.
        ngram = explode_outer(concat(array(lit(None)), *substrings))
        exploded = names.withColumn("lowered", lower("product_name")).withColumn(
            "piece", ngram
        )
        best_rule = F.min("rule")
        return (
            rules_by_prefix.join(exploded)
            .filter(isnull("piece") | contains("lowered", "keyword"))
            .groupBy(*names.columns)
            .agg(
                best_rule["rule_id"].alias("rule_id"),
                best_rule["category"].alias("reply"),
            )
        )

    return apply_rules


def recorded_categories(calls: DataFrame) -> DataFrame:
    """Return each product's ``category`` from its latest call in a language model's log."""
    last_reply = max_by("reply", "call_id")
    return calls.groupBy("product_name").agg(
        category_or_fallback(last_reply).alias("category")
    )


def recorded_categorizer(calls: DataFrame) -> Categorizer:
    """Build a categorizer that replays a model's log, to reprocess tickets without paid calls."""
    replies = recorded_categories(calls).withColumnRenamed("category", "reply")
    return lambda names: names.join(replies, "product_name", "left")


def validate_calls(calls: DataFrame) -> DataFrame:
    """Return deduplicated calls with their category and an ``accepted`` flag for valid replies."""
    reply = col("reply")
    return calls.select(
        "call_id",
        "product_name",
        category_or_fallback(reply).alias("category"),
        parse_category(reply).isNotNull().alias("accepted"),
    ).distinct()


def filter_valid_reviews(labels: DataFrame) -> DataFrame:
    """Keep the manual labels that have a product name and a valid category."""
    return labels.filter(col("product_name").isNotNull() & is_category(col("category")))


def reviewed_categories(labels: DataFrame) -> DataFrame:
    """Return each product's ``category`` from its latest valid review."""
    latest = max_by("category", "label_id").alias("category")
    return filter_valid_reviews(labels).groupBy("product_name").agg(latest)


def confusion_table(calls: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a confusion matrix of reviewed categories against model predictions."""
    # Pre-aggregate by name to avoid join skew: even a hot key contributes only a few rows.
    predictions = (
        validate_calls(calls)
        .groupBy("product_name", col("category").alias("answered"))
        .agg(count("*").alias("calls"))
    )
    reviews = reviewed_categories(labels).withColumnRenamed("category", "reviewed")
    return (
        predictions.join(reviews, "product_name")
        .groupBy("reviewed", "answered")
        .agg(F.sum("calls").alias("calls"), count("*").alias("products"))
        .withColumn(
            "share", col("calls") / F.sum("calls").over(Window.partitionBy("reviewed"))
        )
    )


def rule_coverage(tickets: DataFrame, rules: DataFrame, labels: DataFrame) -> DataFrame:
    """Report the products and lines each keyword rule categorises, and agreement with reviews.

    A rule with no products either never matches or is always shadowed by another rule. A rule
    with fewer ``confirmed`` than ``reviewed`` products has false positives.
    """
    reviews = reviewed_categories(labels).withColumnRenamed("category", "review")
    rule_stats = (
        categorize_products(tickets, rule_categorizer(rules))
        .join(reviews, "product_name", "left")
        .groupBy("rule_id")
        .agg(
            count("*").alias("products"),
            F.sum("lines").alias("lines"),
            count("review").alias("reviewed"),
            count_if(col("review") == col("category")).alias("confirmed"),
        )
    )
    return (
        rules.select("rule_id", "keyword", "category")
        .join(rule_stats, "rule_id", "left")
        .fillna(0)
    )
