"""Streaming categorisation of line items. Reviews take precedence over keyword rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.amounts import money
from tillroll.operators.categorize import (
    Categorizer,
    categorize,
    reviewed_categories,
    rule_categorizer,
)
from tillroll.operators.tickets import explode_lines, parse_messages, with_doubles
from tillroll.scaling.joins import Lookup
from tillroll.scaling.reuse import cached
from tillroll.schemas import FALLBACK_CATEGORY
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.queries import for_each_batch

_LINE_SCHEMA = (
    "msg_offset bigint, line_no int, product_name string, total_price decimal(18,4), "
    "category string, source string"
)
_TOTALS_SCHEMA = (
    "category string, source string, lines bigint, total_spent decimal(38,4)"
)


class CategorizedLineTable:
    """A table of categorised ``lines`` and their running totals.

    The ``source`` column records each category's origin: ``review``, ``rule`` or ``fallback``.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.lines = VersionedTable(spark, f"{base_path}/lines", _LINE_SCHEMA)
        self._totals = VersionedTable(
            spark, f"{base_path}/totals", _TOTALS_SCHEMA, ["category", "source"]
        )

    def start(
        self,
        messages: DataFrame,
        labels: DataFrame,
        rules: DataFrame,
        interval: str | None,
    ) -> StreamingQuery:
        """Categorise a stream of messages with the static ``labels`` and ``rules``."""
        categorizer = rule_categorizer(rules)

        def process_batch(lines: DataFrame, batch_id: int) -> None:
            with cached(lines):
                names = lines.select("product_name").dropna().distinct()
                category_lookup = Lookup(
                    _match_categories(names, labels, categorizer), "product_name"
                )
                fallback = {"category": FALLBACK_CATEGORY, "source": "fallback"}
                self.lines.append(
                    category_lookup.join(lines).fillna(fallback), batch_id
                )
            new_lines = self.lines.read_last().withColumns(
                {"lines": lit(1), "total_spent": col("total_price")}
            )
            agg_exprs = [F.sum(name).alias(name) for name in ("lines", "total_spent")]
            self._totals.accumulate(new_lines, agg_exprs, batch_id)

        tickets = parse_messages(messages, "items.name", "items.total_price")
        price = money(col("total_price")).alias("total_price")
        stream = explode_lines(tickets, "name", "total_price").select(
            "msg_offset", "line_no", "product_name", price
        )
        return for_each_batch(stream, self._totals, process_batch, interval)

    def totals(self) -> DataFrame:
        """Return the running line count and spend per category and source."""
        return with_doubles(self._totals.read())


def _match_categories(
    names: DataFrame, labels: DataFrame, categorizer: Categorizer
) -> DataFrame:
    """Return ``category`` and ``source`` for product names that have a review or match a rule."""
    reviewed = reviewed_categories(labels).withColumnRenamed("category", "reviewed")
    return (
        categorize(names, categorizer)
        .join(reviewed, "product_name", "left")
        .filter("reviewed IS NOT NULL OR rule_id IS NOT NULL")
        .select(
            "product_name",
            coalesce("reviewed", "category").alias("category"),
            when(isnull("reviewed"), "rule").otherwise("review").alias("source"),
        )
    )
