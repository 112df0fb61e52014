"""Find each product's most similar alternative with a lower median price.

Similarity is the Jaccard index of the names' word sets. An alternative must have the same first
word and a similarity in [0.5, 1); identical word sets are treated as the same product.

Thousands of products can be mutually similar (milks, for example), so enumerating similar pairs
would be quadratic. Instead, each name is indexed by its word subsets, only the cheapest products
per subset are kept, and each product looks up its own subsets. This is exact and linear in the
number of products. The rare names that are too long for subset indexing are grouped by shape (see
:func:`_with_shapes`), and only the shapes go through an exact prefix-filter join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    bit_count,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    getbit,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tillroll.functions.evaluation import evaluate_once
from tillroll.functions.text import words
from tillroll.operators.tickets import priced_lines, with_doubles
from tillroll.scaling.joins import Lookup
from tillroll.scaling.medians import lower_medians
from tillroll.scaling.reuse import materialize
from tillroll.settings import get_shuffle_partitions

# A name with this many distinct words is indexed under 1486 subsets, versus 11 for a typical name.
MAX_SUBSET_WORDS = 12


def cheaper_alternatives(
    tickets: DataFrame, min_lines: int = 3, subset_words: int = MAX_SUBSET_WORDS
) -> DataFrame:
    """Return each product's most similar cheaper alternative, if any.

    Ties are broken by lowest price, then name. Products need at least ``min_lines`` priced lines.
    ``subset_words`` affects performance only, not the result.
    """
    products = materialize(
        lower_medians(priced_lines(tickets), ["product_name"], "unit_price")
        .filter(col("observations") >= min_lines)
        .withColumn("words", evaluate_once(array_distinct(words(col("product_name")))))
        .filter(array_size("words") > 0)
        .select(
            "product_name",
            col("unit_price").alias("price"),
            get("words", 0).alias("head"),
            sort_array(F.slice("words", 2, array_size("words"))).alias("rest"),
            array_size("words").alias("length"),
        )
    )
    candidates = _find_candidates_by_subset(
        products.filter(col("length") <= subset_words)
    )
    if not products.filter(col("length") > subset_words).isEmpty():
        candidates = candidates.unionByName(
            _find_candidates_by_shape(products, subset_words)
        )

    intersection_size = 1 + array_size(array_intersect("rest", "offer.rest"))
    union_size = 1 + array_size(array_union("rest", "offer.rest"))
    best_offer = F.min(struct(-col("similarity"), "offer.price", "offer.product_name"))
    return with_doubles(
        candidates.withColumn("similarity", intersection_size / union_size)
        .filter("offer.price < price AND similarity >= 0.5 AND similarity < 1")
        .groupBy("product_name", "price")
        .agg(
            best_offer["product_name"].alias("alternative"),
            best_offer["price"].alias("alternative_price"),
            F.max("similarity").alias("similarity"),
        )
    )


def _offer_struct() -> Column:
    """Build the struct for an offer (a candidate alternative), which sorts by price, then name."""
    return struct("price", "product_name", "rest")


def _with_subsets(products: DataFrame) -> DataFrame:
    """Explode each ``subset`` of ``rest`` that, with ``head``, covers at least half the name."""
    masks = sequence(lit(0), expr("shiftleft(1, length - 1) - 1"))
    subset = F.filter("rest", lambda _, index: getbit(col("mask"), index) == 1)
    return (
        products.withColumn("mask", explode(masks))
        .filter(2 * (1 + bit_count("mask")) >= col("length"))
        .withColumn("subset", subset)
    )


def _find_candidates_by_subset(products: DataFrame) -> DataFrame:
    """Find candidate pairs among short names by joining on word subsets.

    Shared words and length determine similarity, so only the cheapest offer per subset and length
    can be the best. Two are kept because the cheapest may have the same word set as the product.
    """
    word_sets = products.groupBy("head", "rest", "length").agg(
        F.min(_offer_struct()).alias("offer")
    )
    row_num = row_number().over(
        Window.partitionBy("head", "subset", "length").orderBy("offer")
    )
    cheapest = (
        _with_subsets(word_sets).withColumn("place", row_num).filter("place <= 2")
    )
    offers = Lookup(cheapest.select("head", "subset", "offer"), "head", "subset")
    candidates = offers.join(_with_subsets(products), "inner")
    return candidates.select("product_name", "price", "rest", "offer")


def _find_candidates_by_shape(products: DataFrame, subset_words: int) -> DataFrame:
    """Find candidate pairs in which at least one name has more than ``subset_words`` words.

    Two offers are kept per shape because the cheapest may have the same word set as the product.
    """
    eligible = products.filter(2 * col("length") > subset_words)
    hashed = eligible.withColumn("wording", _digest("head", "rest"))
    word_sets = _with_shapes(
        hashed.groupBy("wording", "head", "length").agg(
            F.min(_offer_struct()).alias("offer")
        )
    )
    row_num = row_number().over(Window.partitionBy("shape").orderBy("offer"))
    cheapest = materialize(
        word_sets.withColumn("place", row_num)
        .filter("place <= 2")
        .orderBy("offer.price", "offer.product_name")
        .withColumn("rank", monotonically_increasing_id())
    )
    matches = _find_cheapest_matches(cheapest.filter("place = 1"), subset_words)
    candidate_ranks = matches.union(cheapest.select("shape", "rank"))
    offers = Lookup(cheapest.select("rank", "offer"), "rank").join(
        candidate_ranks, costly=True
    )
    product_shapes = Lookup(word_sets.select("wording", "shape"), "wording").join(
        hashed, "inner"
    )
    candidates = Lookup(offers, "shape").join(product_shapes, "inner")
    return candidates.select("product_name", "price", "rest", "offer")


def _digest(*cols: str | Column) -> Column:
    return unhex(sha2(concat_ws(" ", *cols), 256))


def _with_shapes(word_sets: DataFrame) -> DataFrame:
    """Add ``shared`` and ``shape`` columns, dropping word sets that cannot have a match.

    ``shared`` lists, rarest first, the words of ``rest`` that occur in another word set with the
    same ``head``. Word sets with the same ``shape`` differ only in words unique to them, such as
    a batch number, so they are equally similar to every other word set.
    """
    exploded = word_sets.select("wording", "head", explode("offer.rest").alias("word"))
    counts = Lookup(
        exploded.groupBy("head", "word").count().filter("count > 1"), "head", "word"
    )
    rarest_first = sort_array(collect_list(struct("count", "word")))["word"]
    shared = (
        counts.join(exploded, "inner")
        .groupBy("wording")
        .agg(rarest_first.alias("shared"))
    )
    return materialize(
        word_sets.join(shared, "wording")
        .filter("2 * (1 + size(shared)) >= length")
        .withColumn("shape", _digest("head", col("length").cast("string"), "shared"))
    )


def _find_cheapest_matches(shapes: DataFrame, subset_words: int) -> DataFrame:
    """Return the lowest ``rank`` among matching shapes, per ``shape`` and similarity score.

    Pairs are verified and aggregated in the task that generates them, so they are never
    materialized or shuffled.
    """
    members = materialize(
        _assign_blocking_cells(shapes, subset_words)
        .join(shapes, "rank")
        .select("cell", struct("length", "rank", "shape", "shared").alias("one"))
        .repartition(get_shuffle_partitions(shapes.sparkSession), "one.rank")
    )
    long_names = members.filter(col("one.length") > subset_words).toDF("cell", "other")
    left, right = col("one"), col("other")
    overlap = 1 + array_size(array_intersect(left["shared"], right["shared"]))
    directed_pairs = (
        struct(source["shape"].alias("shape"), target["rank"].alias("rank"))
        for source, target in ((left, right), (right, left))
    )
    return (
        Lookup(long_names, "cell")
        .join(members, "inner")
        .filter((left < right) & (2 * left["length"] >= right["length"]))
        .withColumn(
            "similarity", overlap / (left["length"] + right["length"] - overlap)
        )
        .filter("similarity >= 0.5")
        .select("similarity", inline(array(*directed_pairs)))
        .groupBy("shape", "similarity")
        .agg(F.min("rank").alias("rank"))
        .drop("similarity")
    )


def _assign_blocking_cells(shapes: DataFrame, subset_words: int) -> DataFrame:
    """Return the blocking keys (``cell``) of each shape, identified by its ``rank``.

    Uses prefix filtering: names that share half their words must share one from the rarer half of
    each. Prefix words that occur in exactly the same shapes map to one cell, so two long names are
    compared once for all those words rather than once per word.
    """
    prefix = F.slice("shared", 1, expr("size(shared) + 2 - int(ceil(length / 2))"))
    postings = shapes.select("rank", "length", "head", explode(prefix).alias("word"))
    has_candidates = (count("*") > 1) & (F.max("length") > subset_words)
    cells = (
        postings.groupBy("head", "word")
        .agg(
            bit_xor(xxhash64("rank")).alias("cell"), has_candidates.alias("worthwhile")
        )
        .filter("worthwhile")
    )
    return (
        Lookup(cells, "head", "word")
        .join(postings, "inner")
        .select("rank", "cell")
        .distinct()
    )
