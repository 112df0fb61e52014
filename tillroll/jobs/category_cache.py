"""Cache of one category per product name, to avoid repeat model calls for known names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    get,
    isnull,
    lit,
    when,
)

from tillroll.functions.categories import parse_category
from tillroll.operators.categorize import Categorizer
from tillroll.scaling.reuse import materialize
from tillroll.schemas import CATEGORIES, FALLBACK_CATEGORY
from tillroll.sources.versioned import VersionedTable

# `votes` stores one count per category in this order, which is also the tie-break order.
_VOTE_CATEGORIES = sorted(CATEGORIES)
_SCHEMA = (
    "product_name string, calls bigint, votes array<bigint>, last_call_at timestamp_ntz"
)


class CategoryCache:
    """Counts valid model answers as votes and resolves each name to its most frequent category."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _SCHEMA, ["product_name"])

    def merge(self, calls: DataFrame, load: int) -> None:
        """Merge a batch of logged calls idempotently. ``load`` is an increasing batch ID."""
        answers = (
            calls.filter("product_name IS NOT NULL")
            .select(
                "call_id", "product_name", "replied_at", parse_category(col("reply"))
            )
            .toDF("call_id", "product_name", "replied_at", "vote")
            .distinct()
        )
        vote_counts = answers.groupBy("product_name").agg(
            count("*").alias("calls"),
            array(
                *(count_if(col("vote") == label) for label in _VOTE_CATEGORIES)
            ).alias("votes"),
            F.max("replied_at").alias("last_call_at"),
        )
        merge_exprs = [
            F.sum("calls").alias("calls"),
            array(
                *(F.sum(get("votes", i)) for i in range(len(_VOTE_CATEGORIES)))
            ).alias("votes"),
            F.max("last_call_at").alias("last_call_at"),
        ]
        self._table.accumulate(vote_counts, merge_exprs, mark=load)

    def read(self) -> DataFrame:
        """Return each name's most frequent ``category``, or the fallback if no answer was valid."""
        max_votes = array_max("votes")
        top_category = element_at(
            lit(_VOTE_CATEGORIES), array_position("votes", max_votes).cast("int")
        )
        valid_calls = aggregate("votes", lit(0).cast("bigint"), lambda acc, x: acc + x)
        return self._table.read().select(
            "product_name",
            when(max_votes > 0, top_category)
            .otherwise(FALLBACK_CATEGORY)
            .alias("category"),
            "calls",
            valid_calls.alias("valid_calls"),
            "last_call_at",
        )

    def in_front_of(self, categorizer: Categorizer) -> Categorizer:
        """Wrap ``categorizer`` so that it only receives names with no valid cached answer."""

        def categorize_with_cache(names: DataFrame) -> DataFrame:
            valid_entries = self.read().filter("valid_calls > 0")
            cached_replies = valid_entries.select(
                "product_name", col("category").alias("reply")
            )
            lookup_results = materialize(
                names.join(cached_replies, "product_name", "left")
            )
            model_replies = categorizer(
                lookup_results.filter(isnull("reply")).drop("reply")
            )
            cache_hits = lookup_results.filter("reply IS NOT NULL")
            return cache_hits.unionByName(model_replies, allowMissingColumns=True)

        return categorize_with_cache
