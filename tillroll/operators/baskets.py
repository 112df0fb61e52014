"""Market basket analysis: find products that are bought together.

A basket is the set of product names on one ticket. Itemsets are extended one product at a time,
and only if they are already frequent (the Apriori principle), so infrequent products are never
paired. Identical baskets are deduplicated and weighted by count.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    asc,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from tillroll.functions.evaluation import evaluate_once
from tillroll.operators.tickets import entries
from tillroll.scaling.joins import Lookup
from tillroll.scaling.ordering import ranked
from tillroll.scaling.reuse import materialize
from tillroll.settings import get_shuffle_partitions

# Longer baskets are split across tasks, each seeding itemsets from this many products.
_PRODUCTS_PER_TASK = 64
# Baskets with more products than this are probed for candidate pairs instead of fully enumerated.
LARGE_BASKET_THRESHOLD = 500


class _Baskets(NamedTuple):
    distinct: DataFrame  # Columns: basket, names, copies
    total: int
    longest: int


def products_bought_together(
    tickets: DataFrame, min_baskets: int = 3, giant_basket: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence and lift.

    Baskets of every size are counted in full; ``giant_basket`` affects performance only.
    """
    baskets = _build_baskets(tickets)
    products = _find_frequent_products(baskets, min_baskets)
    encoded = _encode_baskets(baskets, products)
    if baskets.longest > giant_basket:
        pairs = _count_pairs_skew_aware(encoded, min_baskets, giant_basket)
    else:
        pairs = _count_pairs(encoded)
    pairs = pairs.filter(col("baskets") >= min_baskets)

    product_details = products.table.select(
        "id", struct("name", "baskets").alias("product")
    )
    product_lookup = Lookup(product_details, "id")
    for index, side in enumerate(("one", "other")):
        keyed_pairs = pairs.withColumn("id", col(f"id_{index}"))
        pairs = product_lookup.join(keyed_pairs).withColumnRenamed("product", side)

    first = least("one", "other")
    second = greatest("one", "other")
    pair_count = col("baskets").cast("double")
    product_of_counts = first["baskets"].cast("double") * second["baskets"]
    return pairs.select(
        first["name"].alias("product_a"),
        second["name"].alias("product_b"),
        "baskets",
        (pair_count / first["baskets"]).alias("confidence_a"),
        (pair_count / second["baskets"]).alias("confidence_b"),
        (pair_count * baskets.total / product_of_counts).alias("lift"),
    )


def frequent_baskets(
    silver: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    min_support: float = 0.001,
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` products that meet ``min_baskets`` and ``min_support``.

    Tickets are deduplicated first; otherwise a few copies of one long ticket would dominate the
    result.
    """
    baskets = _build_baskets(silver.distinct())
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * baskets.total))
    products = _find_frequent_products(baskets, min_count)
    itemsets_by_size = (
        df.select(array(*df.drop("baskets").columns).alias("ids"), "baskets")
        for df in _find_frequent_itemsets(
            _encode_baskets(baskets, products), min_count, max_size
        )
    )
    items = reduce(DataFrame.union, itemsets_by_size).withColumn("id", explode("ids"))
    return (
        Lookup(products.table.select("id", "name"), "id")
        .join(items)
        .groupBy("ids", "baskets")
        .agg(sort_array(collect_list("name")).alias("products"))
        .select(
            "products",
            array_size("ids").alias("size"),
            "baskets",
            (col("baskets") / baskets.total).alias("support"),
        )
    )


def _build_baskets(tickets: DataFrame) -> _Baskets:
    raw_names = entries(tickets, "items", ["name"])["name"]
    names = sort_array(array_except(raw_names, array(lit(None))))
    baskets = materialize(
        tickets.select(evaluate_once(names).alias("names"))
        .filter(array_size("names") > 0)
        .groupBy("names")
        .agg(count("*").alias("copies"))
        .withColumn("basket", monotonically_increasing_id())
    )
    total, longest = baskets.agg(F.sum("copies"), F.max(array_size("names"))).first()
    return _Baskets(baskets, total or 0, longest or 0)


def _find_frequent_products(baskets: _Baskets, min_count: int) -> Lookup:
    """Return products in at least ``min_count`` baskets, with ``id`` ascending by frequency."""
    counts = (
        baskets.distinct.select(explode("names").alias("name"), "copies")
        .groupBy("name")
        .agg(F.sum("copies").alias("baskets"))
        .filter(col("baskets") >= min_count)
    )
    ranked_products = ranked(counts, [asc("baskets"), asc("name")])
    return Lookup(ranked_products.withColumnRenamed("position", "id"), "name")


def _encode_baskets(baskets: _Baskets, products: Lookup) -> DataFrame:
    """Encode baskets as sorted ``ids`` of frequent products, dropping those with fewer than two."""
    items = baskets.distinct.select("basket", "copies", explode("names").alias("name"))
    return materialize(_group_ids_by_basket(products.join(items, "inner")))


def _group_ids_by_basket(items: DataFrame) -> DataFrame:
    ids = sort_array(collect_list("id")).alias("ids")
    return items.groupBy("basket", "copies").agg(ids).filter(array_size("ids") > 1)


def _find_frequent_itemsets(
    encoded: DataFrame, min_count: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield frequent itemsets (``id_0, id_1, ...``, ``baskets``) for sizes 2 to ``max_size``."""
    itemsets = _singleton_itemsets(encoded)
    id_cols = ["id_0"]
    for size in range(2, max_size + 1):
        id_cols.append(f"id_{size - 1}")
        itemsets = _extend_itemsets(itemsets, id_cols[-1])
        frequent = _count_itemsets(itemsets, *id_cols).filter(
            col("baskets") >= min_count
        )
        if size < max_size:
            frequent_lookup = Lookup(frequent, *id_cols)
            frequent = frequent_lookup.table
            itemsets = frequent_lookup.join(itemsets, "left_semi")
        yield frequent


def _count_pairs(encoded: DataFrame) -> DataFrame:
    return _count_itemsets(
        _extend_itemsets(_singleton_itemsets(encoded), "id_1"), "id_0", "id_1"
    )


def _count_pairs_skew_aware(
    encoded: DataFrame, min_count: int, giant_basket: int
) -> DataFrame:
    """Count all pairs that can reach ``min_count`` without fully enumerating large baskets.

    Counts are exact. A pair can be frequent from large baskets alone only if both products are
    ``regular``, meaning they occur in at least ``min_count`` large baskets, so only those products
    are paired there. Any other frequent pair also occurs in a normal-sized basket. It is generated
    from that basket, then looked up in the few large baskets containing its non-regular product.
    """
    is_large = array_size("ids") > giant_basket
    items = encoded.filter(is_large).select(
        "basket", "copies", explode("ids").alias("id")
    )
    regular_flags = items.groupBy("id").agg(
        (F.sum("copies") >= min_count).alias("regular")
    )
    items = materialize(Lookup(regular_flags, "id").join(items))
    pruned_baskets = encoded.filter(~is_large).union(
        _group_ids_by_basket(items.filter("regular"))
    )
    pairs = materialize(_count_pairs(pruned_baskets))

    def probe_large(rare_col: str, other_col: str, other_items: DataFrame) -> DataFrame:
        rare = items.filter("NOT regular").select(
            col("id").alias(rare_col), "basket", "copies"
        )
        others = other_items.select(col("id").alias(other_col), "basket")
        matches = (
            Lookup(rare, rare_col)
            .join(pairs, "inner")
            .join(others, [other_col, "basket"])
        )
        return matches.select("id_0", "id_1", "copies")

    hits = probe_large("id_0", "id_1", items).union(
        probe_large("id_1", "id_0", items.filter("regular"))
    )
    return _count_itemsets(hits.union(pairs), "id_0", "id_1")


def _count_itemsets(itemsets: DataFrame, *id_cols: str) -> DataFrame:
    return itemsets.groupBy(*id_cols).agg(F.sum("copies").alias("baskets"))


def _extend_itemsets(itemsets: DataFrame, id_col: str) -> DataFrame:
    """Extend each itemset with each more frequent product in its basket, which limits fan-out."""
    remaining_ids = F.slice("ids", col("used") + 1, array_size("ids"))
    extended = itemsets.select("*", posexplode(remaining_ids).alias("step", id_col))
    return extended.withColumn("used", col("used") + col("step") + 1).drop("step")


def _singleton_itemsets(encoded: DataFrame) -> DataFrame:
    """Return one row per basket and product ``id_0``; ``used`` is its 1-based index in ``ids``."""
    size = array_size("ids")
    offsets = sequence(lit(0), size - 1, lit(_PRODUCTS_PER_TASK))
    chunks = encoded.withColumn("offset", explode(offsets))
    is_long = size > _PRODUCTS_PER_TASK
    num_partitions = get_shuffle_partitions(encoded.sparkSession)
    repartitioned = chunks.filter(is_long).repartition(
        num_partitions, "basket", "offset"
    )
    chunk_ids = F.slice("ids", col("offset") + 1, _PRODUCTS_PER_TASK)
    return (
        chunks.filter(~is_long)
        .union(repartitioned)
        .select("*", posexplode(chunk_ids).alias("step", "id_0"))
        .select(
            "ids", "copies", "id_0", (col("offset") + col("step") + 1).alias("used")
        )
    )
