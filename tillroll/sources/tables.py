"""Plain Parquet tables, and the data folder that holds the system's stored history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.folders import Folder, make_unique_name

TABLE_SCHEMAS = {
    "silver_tickets": schemas.SILVER_SCHEMA,
    "ticket_messages": schemas.MESSAGE_SCHEMA,
    "receipt_uploads": schemas.UPLOAD_SCHEMA,
    "extractor_replies": schemas.EXTRACTOR_REPLY_SCHEMA,
    "category_replies": schemas.CATEGORY_REPLY_SCHEMA,
    "category_rules": schemas.CATEGORY_RULE_SCHEMA,
    "product_labels": schemas.PRODUCT_LABEL_SCHEMA,
    "bank_movements": schemas.BANK_MOVEMENT_SCHEMA,
}
_JSON_TABLES = ("silver_tickets", "ticket_messages", "extractor_replies")

# Compressed JSON bytes that justify a separate task, and Spark's default minimum split size.
_BYTES_PER_PARSING_TASK = 192 << 10
_MIN_SPLIT_BYTES = 4 << 20
# Maximum bytes per micro-batch while a stream catches up on the stored history.
BATCH_BYTES = 256 << 30
# By default, a file stream silently ignores files that are a week older than the newest.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": str(BATCH_BYTES), "maxFileAge": "36500d"}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    null_struct = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)


def read_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame with ``schema`` if it does not exist."""
    if not Folder(spark, path).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).options(**options).parquet(path)


def scanned_bytes(scan: DataFrame) -> int:
    """Return the total input file size of an untransformed scan, from Spark's file listing."""
    return int(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())


def repartition_for_parsing(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a small table of JSON that Spark would parse on at most half of the cores.

    Spark sizes tasks by compressed bytes, and ticket JSON compresses tenfold. A table that is large
    or has enough files is returned unchanged. For a stream, pass a batch ``scan`` of its files.
    """
    scan = df if scan is None else scan
    size_bytes = scanned_bytes(scan)
    num_partitions = min(
        scan.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _BYTES_PER_PARSING_TASK,
    )
    if (
        2 * (size_bytes // _MIN_SPLIT_BYTES + 1) > num_partitions
        or 2 * len(scan.inputFiles()) > num_partitions
    ):
        return df
    return df.repartition(num_partitions)


def read_batches(
    spark: SparkSession, *paths: str, schema: str | None = None
) -> DataFrame:
    """Read Parquet files with different schema versions as one table, matching columns by name.

    All rows are kept, and columns missing from a file are null. Unless the merged ``schema`` is
    given, every file's footer is read first to infer it.
    """
    reader = (
        spark.read.schema(schema)
        if schema
        else spark.read.option("mergeSchema", "true")
    )
    return reader.parquet(*paths)


def write_to_inbox(
    df: DataFrame, inbox: str, label: str, partition_by: Sequence[str] = ()
) -> None:
    """Atomically write ``df`` to the inbox subfolder ``label``, unless it already exists."""
    folder = Folder(df.sparkSession, inbox)
    if not folder.holds(label):
        staging_dir = make_unique_name("_pending")
        try:
            df.write.partitionBy(*partition_by).parquet(f"{inbox}/{staging_dir}")
            folder.rename(staging_dir, label)
        finally:
            folder.remove(staging_dir)


def stream_inbox(
    spark: SparkSession, inbox: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream the batches written by :func:`write_to_inbox`."""
    return spark.readStream.schema(schema).options(**options).parquet(f"{inbox}/[^_.]*")


def stream_files(
    spark: SparkSession, path: str, schema: str, single_batch: bool = False
) -> DataFrame:
    """Stream a Parquet file or folder in size-limited batches, unless ``single_batch`` is set."""
    options = (
        {"maxFileAge": FILE_STREAM_OPTIONS["maxFileAge"]}
        if single_batch
        else FILE_STREAM_OPTIONS
    )
    parent, separator, name = path.rpartition("/")
    # The file source accepts a single or missing file only as a glob pattern, hence the braces.
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def export_records(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder as JSON Lines, including null fields."""
    df.write.option("ignoreNullFields", "false").json(path)


@dataclass(frozen=True)
class DataFolder:
    """A folder with one ``<table>.parquet`` file or directory per table in ``TABLE_SCHEMAS``."""

    spark: SparkSession
    path: str

    def path_of(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{table}.parquet"

    def read(self, table: str, parsing: bool = True) -> DataFrame:
        """Read a full table. Pass ``parsing=False`` if its JSON will not be parsed."""
        scan = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path_of(table))
        return (
            repartition_for_parsing(scan) if parsing and table in _JSON_TABLES else scan
        )

    def stream(self, table: str, parsing: bool = True) -> DataFrame:
        """Stream a table's files, oldest first, without copying them."""
        scan = self.read(table, parsing=False)
        stream_df = stream_files(self.spark, self.path_of(table), TABLE_SCHEMAS[table])
        return (
            repartition_for_parsing(stream_df, scan)
            if parsing and table in _JSON_TABLES
            else stream_df
        )
