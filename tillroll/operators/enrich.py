"""Enrich ticket lines with categories, preserving their nesting and order."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tillroll.functions import ticket_json
from tillroll.functions.evaluation import evaluate_once
from tillroll.operators.gold import spend_lines
from tillroll.operators.tickets import entries, parse_messages, with_doubles
from tillroll.scaling.joins import Lookup
from tillroll.scaling.reuse import materialize
from tillroll.schemas import FALLBACK_CATEGORY, LINE_FIELDS
from tillroll.settings import INLINE_BYTES

# Maps a line and its looked-up category, which may be null, to a new line.
Rewrite = Callable[[Column, Column], Column]

_INLINE_BUCKETS = 1024


def enrich_tickets(tickets: DataFrame, categories: DataFrame, key: str) -> DataFrame:
    """Replace the category of every line in parsed tickets. The ``key`` column must be unique.

    ``categories`` has one ``category`` per ``product_name``. Lines with an unmatched or null name
    get the fallback category, and null ``items`` becomes an empty array.
    """
    non_fallback = categories.filter(col("category") != FALLBACK_CATEGORY)
    lookup = Lookup(non_fallback.select("product_name", "category"), "product_name")

    def set_category(line: Column, category: Column) -> Column:
        fields = (
            line[field].alias(field) for field in LINE_FIELDS if field != "category"
        )
        return struct(
            *fields, coalesce(category, lit(FALLBACK_CATEGORY)).alias("category")
        )

    normalized = tickets.withColumn("items", coalesce("items", array()))
    return rewrite_lines(normalized, lookup, set_category, key)


def enrich_messages(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the categorised ``items`` of each message that is a non-empty JSON object."""
    has_keys = col("is_object") & ~ticket_json.is_empty_object(
        col("value").cast("string")
    )
    tickets = (
        parse_messages(messages, "items").filter(has_keys).select("msg_offset", "items")
    )
    return enrich_tickets(tickets, categories, "msg_offset")


def recategorize(silver: DataFrame, categories: Lookup) -> DataFrame:
    """Update silver's line categories from a lookup. Unchanged tickets keep their exact JSON."""

    def update_category(line: Column, category: Column) -> Column:
        return line.withField("category", coalesce(category, line["category"]))

    decoded = silver.withColumns(
        {"stored": col("items"), "items": entries(silver, "items", LINE_FIELDS)}
    ).withColumn("before", col("items.category"))
    has_changed = col("items.category") != col("before")
    items_json = when(has_changed, ticket_json.encode(col("items"))).otherwise(
        col("stored")
    )
    rewritten = rewrite_lines(decoded, categories, update_category)
    return rewritten.withColumn("items", items_json).select(*silver.columns)


def category_transitions(silver: DataFrame, categories: Lookup) -> DataFrame:
    """Aggregate line counts and spend by category before and after :func:`recategorize`.

    Lines whose category does not change are included.
    """
    lines = spend_lines(silver).select("product_name", "total_price", "category")
    return with_doubles(
        categories.join(
            lines.withColumnRenamed("category", "old_category"), costly=True
        )
        .groupBy(
            "old_category", coalesce("category", "old_category").alias("new_category")
        )
        .agg(count("*").alias("lines"), F.sum("total_price").alias("total_spent"))
    )


def rewrite_lines(
    tickets: DataFrame, categories: Lookup, rewrite: Rewrite, key: str | None = None
) -> DataFrame:
    """Apply ``rewrite`` to each line of parsed tickets, given a ``category`` per product name.

    A lookup table within ``INLINE_BYTES`` is inlined as a literal, which avoids shuffling tickets.
    A larger one is joined on product name, and the lines are regrouped by the unique ``key``
    column. If ``key`` is ``None``, a surrogate key is generated first.
    """
    if categories.size_bytes <= INLINE_BYTES.of(tickets.sparkSession):
        get_category = _build_inline_lookup(categories.table)
        lines = transform(
            "items", lambda line: rewrite(line, get_category(line["name"]))
        )
        return tickets.withColumn("items", lines)
    if key is None:
        keyed_tickets = materialize(
            tickets.withColumn("_number", monotonically_increasing_id())
        )
        return _rewrite_by_join(keyed_tickets, categories, rewrite, "_number").drop(
            "_number"
        )
    return _rewrite_by_join(tickets, categories, rewrite, key)


def _build_inline_lookup(categories: DataFrame) -> Callable[[Column], Column]:
    """Inline a small table as a literal, bucketed by hash because Spark map lookups are linear."""

    def get_bucket(name: Column) -> Column:
        return pmod(F.hash(name), lit(_INLINE_BUCKETS))

    buckets: list[dict[str, str]] = [{} for _ in range(_INLINE_BUCKETS)]
    df = categories.select(
        get_bucket(col("product_name")), "product_name", "category"
    ).dropna()
    for bucket_id, name, category in df.collect():
        buckets[bucket_id][name] = category
    lookup_literal = from_json(lit(json.dumps(buckets)), "array<map<string,string>>")
    return lambda name: try_element_at(get(lookup_literal, get_bucket(name)), name)


def _rewrite_by_join(
    tickets: DataFrame, categories: Lookup, rewrite: Rewrite, key: str
) -> DataFrame:
    # Explode each ticket into a payload row and one row per name, to parse and shuffle it once.
    def make_row(ticket=None, index=None, name=None) -> Column:
        fields = {"ticket": ticket, "index": index, "product_name": name}
        return struct(*(lit(value).alias(field) for field, value in fields.items()))

    names = transform(
        "items", lambda line, index: make_row(index=index, name=line["name"])
    )
    rows = concat(array(make_row(struct(*tickets.columns))), coalesce(names, array()))
    indexed_category = when(col("index").isNotNull(), struct("index", "category"))
    ordered_categories = sort_array(collect_list(indexed_category))["category"]
    # Unlike `first`, `collect_list` does not copy the ticket again for every row in the group.
    ticket = get(collect_list("ticket"), 0)
    lines = transform("items", lambda line, index: rewrite(line, get("_found", index)))
    return (
        categories.join(tickets.select(key, inline(rows)), costly=True)
        .groupBy(key)
        .agg(ticket.alias("ticket"), ordered_categories.alias("_found"))
        .select("ticket.*", evaluate_once(col("_found")).alias("_found"))
        .withColumn("items", lines)
        .drop("_found")
    )
