"""Entity resolution for supermarkets, products and receipts.

Matching uses blocking keys instead of pairwise comparisons. Each row is linked to one
representative of each of its blocks, and the groups are the connected components of that graph.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    sha2,
    struct,
    substring,
    when,
)

from tillroll.functions.amounts import money, stored_money, sum_or_zero
from tillroll.functions.dates import valid_date
from tillroll.functions.text import match_key, nullify_missing, strip_legal_suffix
from tillroll.operators.tickets import explode_lines, parse_messages
from tillroll.scaling.components import with_components
from tillroll.scaling.joins import Lookup
from tillroll.scaling.reuse import materialize

# In shorter keys, an edit distance of one produces too many false matches.
MIN_FUZZY_LENGTH = 8
RECEIPT_MATCH_FIELDS = ("supermarket", "time", "location", "total")


def unify_supermarket_names(silver: DataFrame) -> DataFrame:
    """Map each supermarket spelling to its group's most frequent name and total spend."""
    names = (
        silver.filter("supermarket IS NOT NULL")
        .groupBy("supermarket")
        .agg(
            count("*").alias("tickets"),
            F.sum(stored_money(col("total"))).alias("spent"),
        )
    )
    grouped = _group_spellings(names, match_key(strip_legal_suffix(col("supermarket"))))
    group_stats = grouped.groupBy("component").agg(
        _most_frequent_name("supermarket", "tickets").alias("canonical"),
        count("*").alias("spellings"),
        sum_or_zero(col("spent")).cast("double").alias("group_spent"),
    )
    enriched = Lookup(group_stats, "component").join(grouped)
    return enriched.select(
        "supermarket", "tickets", "canonical", "spellings", "group_spent"
    )


def unify_product_names(tickets: DataFrame) -> DataFrame:
    """Map each product spelling to its group's most frequent name and category.

    Names with different digits are never linked, so different pack sizes are not merged.
    """
    line_counts = materialize(
        explode_lines(tickets, "name", "category")
        .filter("product_name IS NOT NULL")
        .groupBy("product_name", "category")
        .agg(count("*").alias("lines"))
    )
    names = line_counts.groupBy("product_name").agg(F.sum("lines").alias("lines"))
    grouped = _group_spellings(names, match_key(col("product_name")), fixed_digits=True)
    categories = (
        Lookup(grouped.select("product_name", "component"), "product_name")
        .join(line_counts.filter("category IS NOT NULL"))
        .groupBy("component", "category")
        .agg(F.sum("lines").alias("lines"))
        .groupBy("component")
        .agg(_most_frequent_name("category", "lines").alias("category"))
    )
    group_stats = grouped.groupBy("component").agg(
        _most_frequent_name("product_name", "lines").alias("canonical"),
        count("*").alias("spellings"),
    )
    enriched = Lookup(
        group_stats.join(categories, "component", "left"), "component"
    ).join(grouped)
    return enriched.select(
        "product_name", "lines", "canonical", "spellings", "category"
    )


def _most_frequent_name(name_col: str, count_col: str) -> Column:
    """Build an aggregate for the name with the highest count, breaking ties lexicographically."""
    return F.min(struct(-col(count_col), name_col))[name_col]


def _group_spellings(
    names: DataFrame, key: Column, fixed_digits: bool = False
) -> DataFrame:
    """Add a ``component`` that is shared by names whose keys are equal or one edit apart."""
    keyed = materialize(
        names.withColumns({"key": key, "own": monotonically_increasing_id()})
    )
    # Names with equal keys share a node. Empty keys cannot be matched, so each gets its own node.
    node_lookup = Lookup(
        keyed.filter("key != ''").groupBy("key").agg(F.min("own").alias("node")), "key"
    )
    nodes = node_lookup.join(keyed).withColumn("node", coalesce("node", "own"))
    return materialize(
        with_components(nodes, find_one_edit_links(node_lookup.table, fixed_digits))
    )


def find_one_edit_links(keys: DataFrame, fixed_digits: bool = False) -> DataFrame:
    """Return edges connecting distinct keys that differ by one insertion or substitution.

    Each key is indexed by itself and by all of its single-character deletion variants. Keys that
    yield the same variant at the same position differ by a substitution, and a key that equals
    another's variant differs from it by an insertion. The alphabet size bounds the number of keys
    per variant and position. With ``fixed_digits``, digits are never deleted.
    """
    # Keys are ASCII, so they can be sliced as bytes without scanning for character offsets.
    eligible_keys = keys.filter(length("key") >= MIN_FUZZY_LENGTH)
    positions = explode(sequence(lit(0), length("key"))).alias("position")
    variants = eligible_keys.select("node", col("key").cast("binary")).select(
        "*", positions
    )
    is_original = col("position") == 0
    if fixed_digits:
        variants = variants.filter(
            is_original | ~substring("key", "position", 1).between(b"0", b"9")
        )
    variant = overlay("key", lit(b""), "position", 1)
    variants = variants.withColumn(
        "remainder", when(is_original, col("key")).otherwise(variant)
    )
    # Hash long variants; otherwise the shuffle size would be quadratic in the key length.
    digest = sha2("remainder", 256).cast("binary")
    blocking_key = when(length("remainder") < 64, col("remainder")).otherwise(digest)

    window = Window.partitionBy("signature").orderBy("position")
    insertion_match = F.min(when(is_original, col("node"))).over(window)
    substitution_match = F.min("node").over(window.rangeBetween(0, 0))
    block_index = variants.select("node", "position", blocking_key.alias("signature"))
    return block_index.select(
        "node", coalesce(insertion_match, substitution_match).alias("other")
    )


def same_receipt_groups(messages: DataFrame) -> DataFrame:
    """Group messages that were extracted from the same paper receipt.

    Two messages are linked if they have the same valid date and match on at least three of the
    four ``RECEIPT_MATCH_FIELDS``. Missing values never match.
    """
    receipts = materialize(
        parse_messages(messages, "date", *RECEIPT_MATCH_FIELDS).select(
            col("msg_offset").alias("node"),
            valid_date(col("date")).alias("day"),
            *(
                nullify_missing(col(field)).alias(field)
                for field in RECEIPT_MATCH_FIELDS
                if field != "total"
            ),
            money(col("total")).cast("string").alias("total"),
        )
    )
    # Block on the day and three fields. The fourth is masked with "", which is never a real value.
    blocking_cols = ["day", *RECEIPT_MATCH_FIELDS]
    masked_keys = (
        struct(*RECEIPT_MATCH_FIELDS).withField(field, lit(""))
        for field in RECEIPT_MATCH_FIELDS
    )
    block_index = receipts.select("node", "day", inline(array(*masked_keys)))
    shared_blocks = (
        block_index.dropna()
        .groupBy(*blocking_cols)
        .agg(F.min("node").alias("other"), count("*").alias("members"))
        .filter("members > 1")
    )
    edges = Lookup(shared_blocks, *blocking_cols).join(block_index, "inner")

    grouped = with_components(receipts.select("node"), edges)
    group_stats = grouped.groupBy("component").agg(
        F.min("node").alias("first"),
        F.max("node").alias("last"),
        count("*").alias("size"),
    )
    enriched = Lookup(group_stats.filter("size > 1"), "component").join(grouped)
    return enriched.select(
        col("node").alias("msg_offset"),
        coalesce("first", "node").alias("receipt_offset"),
        coalesce("size", lit(1)).alias("readings"),
        (coalesce("last", "node") == col("node")).alias("is_latest"),
    )
