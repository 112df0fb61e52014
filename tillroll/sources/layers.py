"""Readers for the bronze, silver and gold layers. A missing or empty layer returns no rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from tillroll import schemas
from tillroll.sources.plain import load
from tillroll.sources.tables import read_parquet
from tillroll.sources.versioned import VersionedTable

# Silver rows ingested from the topic also carry the source message's offset and timestamp.
SILVER_WITH_ORIGIN_SCHEMA = (
    f"msg_offset bigint, sent_at timestamp_ntz, {schemas.SILVER_SCHEMA}"
)
# Month partition for tickets without a valid date. Arrow cannot read a null partition into pandas.
UNDATED = "undated"


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw messages, exactly as they arrived."""
    return read_parquet(spark, path, schemas.MESSAGE_SCHEMA)


def read_silver(spark: SparkSession, path: str, with_origin: bool = False) -> DataFrame:
    """Read the stored tickets, whether written by a stream, a batch job or another tool."""
    return VersionedTable(
        spark, path, SILVER_WITH_ORIGIN_SCHEMA if with_origin else schemas.SILVER_SCHEMA
    ).read()


def read_monthly_silver(
    spark: SparkSession, path: str, nested: bool = False
) -> DataFrame:
    """Read compacted silver, partitioned by ticket ``month``, which is null for undated tickets."""
    df = load(
        spark,
        path,
        f"{schemas.NESTED_SILVER_SCHEMA if nested else schemas.SILVER_SCHEMA}, month string",
    )
    return df.withColumn("month", nullif("month", lit(UNDATED)))


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read the current spend per supermarket and category."""
    return load(spark, path, schemas.GOLD_SCHEMA)
