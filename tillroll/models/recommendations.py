"""Product recommendations using collaborative filtering on purchase history.

Non-negative implicit ALS represents users and products as latent factor vectors (``tastes``), and
each user-product score is their dot product. A score is bounded by the product of the two vector
norms, so products are scanned in descending norm order until none of the rest can improve the
user's top-k (Teflioudi et al., "LEMP: fast retrieval of large entries in a matrix product", 2015).
The result is exact, and since few products are popular, most are pruned without being scored.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    col,
    count,
    desc,
    explode,
    format_string,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    transform,
    zip_with,
)

from tillroll.operators.replies import user_tickets
from tillroll.operators.tickets import explode_lines
from tillroll.scaling.concurrency import concurrently
from tillroll.scaling.joins import Lookup
from tillroll.scaling.ordering import ranked
from tillroll.scaling.reuse import materialize
from tillroll.settings import get_shuffle_partitions
from tillroll.sources.plain import load, store
from tillroll.sources.tables import empty_table

_PURCHASES_PER_BLOCK = 500_000
_MAX_BLOCKS = 2048
# Initial scan depth beyond a user's purchase count, depth multiplier per iteration, and number of
# product ranks per scan chunk.
_FIRST_DEPTH = 128
_DEEPENING = 4
_STRETCH = 50_000
_USER_PRODUCT_KEYS = ["user_id", "product_name"]
_SUGGESTION_SCHEMA = "user_id bigint, position int, product_name string, score double"


@dataclass(frozen=True)
class RecommendationModel:
    """User and product tables with latent factors (``tastes``) and ``purchases`` counts."""

    users: DataFrame
    products: DataFrame


def split_purchases(
    uploads: DataFrame, log: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct user-product pairs uploaded before ``cutoff``, and on or after it."""
    is_before_cutoff = col("uploaded_at") < cutoff
    pairs_df = materialize(
        explode_lines(user_tickets(uploads, log, "items.name"), "name")
        .filter("product_name IS NOT NULL")
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(
            F.max(is_before_cutoff).alias("early"),
            F.max(~is_before_cutoff).alias("late"),
        )
    )
    return pairs_df.filter("early").select(*_USER_PRODUCT_KEYS), pairs_df.filter(
        "late"
    ).select(*_USER_PRODUCT_KEYS)


def train(
    purchases: DataFrame, folder: str, tastes: int = 8, seed: int = 42
) -> RecommendationModel:
    """Fit ALS with rank ``tastes`` on distinct purchases, and save ``users`` and ``products``."""
    spark = purchases.sparkSession
    users, products, n_purchases = concurrently(
        spark,
        lambda: _numbered(purchases, "user_id", "user"),
        lambda: _numbered(purchases, "product_name", "item"),
        purchases.count,
    )
    user_factors = item_factors = empty_table(spark, "id int, features array<float>")
    if n_purchases:
        n_blocks = min(n_purchases // _PURCHASES_PER_BLOCK + 1, _MAX_BLOCKS)
        # Sort the ratings so floating-point sums do not depend on the input file layout.
        ratings_df = materialize(
            products.join(users.join(purchases).drop("purchases"))
            .select("user", "item", lit(1).alias("rating"))
            .repartition(n_blocks, "user")
            .sortWithinPartitions("user", "item")
        )
        als = ALS(rank=tastes, implicitPrefs=True, nonnegative=True, seed=seed)
        als_model = als.setNumBlocks(n_blocks).fit(ratings_df)
        user_factors, item_factors = als_model.userFactors, als_model.itemFactors
    tables = concurrently(
        spark,
        lambda: store(
            _with_latent_factors(users, "user", user_factors), f"{folder}/users"
        ),
        lambda: store(
            _with_latent_factors(products, "item", item_factors), f"{folder}/products"
        ),
    )
    return RecommendationModel(*tables)


def load_model(spark: SparkSession, folder: str) -> RecommendationModel:
    """Load a model saved by :func:`train`."""
    return RecommendationModel(
        load(spark, f"{folder}/users"), load(spark, f"{folder}/products")
    )


def suggest(
    model: RecommendationModel, purchases: DataFrame, places: int = 5
) -> DataFrame:
    """Return up to ``places`` top-scoring products per user, excluding those already purchased."""
    products_df = model.products.select("product_name", col("tastes").alias("weights"))
    norm_order = [desc(_dot("weights", "weights")), asc("product_name")]
    ranked_df = ranked(products_df, norm_order).withColumnRenamed("position", "place")
    product_lookup = Lookup(ranked_df, "place")
    n_products = product_lookup.table.count()

    depth = least(col("purchases") + places + _FIRST_DEPTH, lit(n_products))
    pending_df = model.users.select(
        "user_id", "tastes", lit(0).alias("read"), depth.alias("depth")
    )
    top_k_df = empty_table(purchases.sparkSession, _SUGGESTION_SCHEMA)
    score_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_name")
    while not pending_df.isEmpty():
        candidates_df = _scores(pending_df, product_lookup).join(
            purchases, _USER_PRODUCT_KEYS, "left_anti"
        )
        top_k_df = materialize(
            top_k_df.unionByName(candidates_df, allowMissingColumns=True)
            .withColumn("position", row_number().over(score_window))
            .filter(col("position") <= places)
        )
        thresholds_df = top_k_df.filter(col("position") == places).select(
            "user_id", "score"
        )
        pending_df = materialize(
            _filter_pending_users(pending_df, product_lookup, thresholds_df, n_products)
        )
    return top_k_df


def suggest_most_popular(
    model: RecommendationModel, purchases: DataFrame, places: int = 5
) -> DataFrame:
    """Return a popularity baseline: each user's unpurchased products with the most buyers."""
    popularity_model = RecommendationModel(
        model.users.withColumn("tastes", lit([1.0])),
        model.products.withColumn("tastes", array(col("purchases").cast("double"))),
    )
    return suggest(popularity_model, purchases, places)


def hit_report(holdout_purchases: DataFrame, **methods: DataFrame) -> DataFrame:
    """Count how many of each method's recommendations were later purchased."""
    report_df = empty_table(
        holdout_purchases.sparkSession, "method string, hits bigint"
    )
    for method, suggestions_df in methods.items():
        hits_df = suggestions_df.join(
            holdout_purchases, _USER_PRODUCT_KEYS, "left_semi"
        )
        report_df = report_df.union(hits_df.agg(lit(method), count("*")))
    return report_df


def _numbered(purchases: DataFrame, key_col: str, id_col: str) -> Lookup:
    """Count ``purchases`` per user or product and assign deterministic integer IDs."""
    counts_df = purchases.groupBy(key_col).agg(count("*").alias("purchases"))
    return Lookup(
        ranked(counts_df, [asc(key_col)]).withColumnRenamed("position", id_col), key_col
    )


def _with_latent_factors(
    id_lookup: Lookup, id_col: str, factors: DataFrame
) -> DataFrame:
    """Join the latent factors, rounded to five significant digits.

    Floating-point sums can differ between runs beyond that precision.
    """
    rounded_factors = transform(
        "features", lambda weight: format_string("%.4e", weight).cast("double")
    )
    joined_df = id_lookup.table.join(factors.withColumnRenamed("id", id_col), id_col)
    return joined_df.select(
        *id_lookup.keys, "purchases", rounded_factors.alias("tastes")
    )


def _dot(left: str, right: str) -> Column:
    terms = zip_with(left, right, lambda x, y: x * y)
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def _scores(users_df: DataFrame, product_lookup: Lookup) -> DataFrame:
    """Score the products ranked from ``read + 1`` through ``depth`` for each user."""
    chunk_starts = sequence(col("read") + 1, "depth", lit(_STRETCH))
    chunk_ranks = sequence("start", least(col("start") + _STRETCH - 1, "depth"))
    candidates_df = (
        users_df.withColumn("start", explode(chunk_starts))
        .repartition(get_shuffle_partitions(users_df.sparkSession), "user_id", "start")
        .withColumn("place", explode(chunk_ranks))
    )
    return product_lookup.join(candidates_df, "inner").select(
        *_USER_PRODUCT_KEYS, _dot("tastes", "weights").alias("score")
    )


def _filter_pending_users(
    users_df: DataFrame,
    product_lookup: Lookup,
    thresholds_df: DataFrame,
    n_products: int,
) -> DataFrame:
    """Keep users whose next product could still enter their top-k, and increase their scan depth."""
    upper_bound = sqrt(_dot("tastes", "tastes") * _dot("weights", "weights"))
    next_depth = least(col("depth") * _DEEPENING, lit(n_products))
    return (
        product_lookup.join(users_df.withColumn("place", col("depth") + 1), "inner")
        .join(thresholds_df, "user_id", "left")
        .filter(col("score").isNull() | (col("score") < upper_bound))
        .select(
            "user_id", "tastes", col("depth").alias("read"), next_depth.alias("depth")
        )
    )
