"""Latest prices and price drop alerts from the ticket stream."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.prices import (
    SHOP_PRODUCT,
    latest_prices,
    price_drops,
    price_quotes,
)
from tillroll.scaling.reuse import cached
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.queries import for_each_batch


class LatestPrices:
    """A table of each product's current price per supermarket."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "supermarket string, product_name string, unit_price double, "
            "price_date date, msg_offset bigint, observations bigint"
        )
        self._table = VersionedTable(spark, path, schema, SHOP_PRODUCT)

    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        """Start a query that upserts the (supermarket, product) pairs seen in each micro-batch."""
        prices = latest_prices(messages)
        return for_each_batch(
            prices, self._table, self._table.upsert, interval, "update"
        )

    def read(self) -> DataFrame:
        """Return the current prices."""
        return self._table.read()


class PriceDropAlerts:
    """Alerts for prices that fall by the fraction ``drop_threshold`` since last seen in a shop."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        drop_threshold: Decimal = Decimal("0.1"),
    ) -> None:
        self._drop = drop_threshold
        self._alerts = VersionedTable(
            spark,
            f"{base_path}/alerts",
            "msg_offset bigint, product_name string, supermarket string, "
            "previous_price double, price double",
        )
        self._last_prices = VersionedTable(
            spark,
            f"{base_path}/last_prices",
            "supermarket string, product_name string, price decimal(18,4)",
            SHOP_PRODUCT,
        )

    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        """Append each alert exactly once. Quotes within a micro-batch are ordered by offset."""
        return for_each_batch(messages, self._last_prices, self._compare, interval)

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self._alerts.read()

    def _compare(self, messages: DataFrame, batch_id: int) -> None:
        with cached(price_quotes(messages)) as quotes:
            # Write alerts first: a replay produces the same alerts until the prices are committed.
            previous = self._last_prices.read_for(quotes)
            self._alerts.append(price_drops(quotes, previous, self._drop), batch_id)
            latest = quotes.groupBy(*SHOP_PRODUCT).agg(
                max_by("price", "msg_offset").alias("price")
            )
            self._last_prices.upsert(latest, batch_id)
