"""Size thresholds for choosing between a small-data fast path and fully distributed execution.

Each threshold is a Spark setting, so it can be tuned with ``--conf``. None of them affects results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup table to broadcast; larger tables use a salted shuffle join.
BROADCAST_BYTES = IntSetting("spark.tillroll.broadcastBytes", 32 << 20)
# Maximum measured size of a category table inlined in the plan to rewrite line items in place.
INLINE_BYTES = IntSetting("spark.tillroll.inlineBytes", 1 << 20)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
