"""Erasure of inactive users' images, extractor replies and card transactions."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillroll.scaling.joins import Lookup
from tillroll.scaling.reuse import materialize
from tillroll.sources import plain
from tillroll.sources.tables import TABLE_SCHEMAS, DataFolder

# In erasure order. Uploads go last because they identify inactive users and link replies to users.
PERSONAL_TABLES = ("extractor_replies", "bank_movements", "receipt_uploads")


class ErasureIncomplete(RuntimeError):
    """The tables are purged, but stale ``folders`` from other runs may still hold erased rows."""

    def __init__(self, folders: list[str], report: DataFrame) -> None:
        super().__init__(
            f"delete these folders to complete the erasure: {', '.join(folders)}"
        )
        self.folders, self.account = folders, report


def erase_departed_users(data: DataFolder, cutoff: date) -> DataFrame:
    """Rewrite the personal data tables, removing users with no uploads on or after ``cutoff``.

    Rows without a user and replies without an upload are retained. Returns a report with the
    ``erased`` flag and the ``rows_before`` and ``rows_after`` counts per ``table_name`` and
    ``user_id``. An interrupted run can be retried.

    The library never deletes files written by another run. If such files have been replaced, this
    raises :class:`ErasureIncomplete` on every run until the listed folders are deleted.
    """
    paths = [data.path_of(table) for table in PERSONAL_TABLES]
    for path in paths:
        plain.finish_replacing(data.spark, path)
    replies, transactions, uploads = _load_personal_tables(data)
    counts_before = materialize(_count_rows_per_user(data, "rows_before"))
    active_users = (
        uploads.filter(col("uploaded_at") >= cutoff).select("user_id").distinct()
    )
    all_users = counts_before.select("user_id").dropna().distinct()
    inactive_users = Lookup(
        all_users.join(active_users, "user_id", "left_anti"), "user_id"
    )
    uploads_to_erase = inactive_users.join(
        uploads.select("upload_id", "user_id"), "left_semi"
    )

    retained_dfs = (
        Lookup(uploads_to_erase.select("upload_id"), "upload_id").join(
            replies, "left_anti"
        ),
        inactive_users.join(transactions, "left_anti"),
        inactive_users.join(uploads, "left_anti"),
    )
    if inactive_users.size_bytes:
        for retained_df, source_df, path in zip(
            retained_dfs, (replies, transactions, uploads), paths
        ):
            plain.store(retained_df.select(*source_df.columns), path)

    counts = counts_before.unionByName(
        _count_rows_per_user(data, "rows_after"), allowMissingColumns=True
    )
    report = (
        counts.groupBy("table_name", "user_id")
        .agg(*(F.max(name).alias(name) for name in ("rows_before", "rows_after")))
        .join(inactive_users.table.withColumn("erased", lit(True)), "user_id", "left")
        .fillna({"erased": False, "rows_after": 0})
        .select("table_name", "user_id", "erased", "rows_before", "rows_after")
    )
    if stale_folders := [
        folder
        for path in paths
        for folder in plain.list_stale_folders(data.spark, path)
    ]:
        raise ErasureIncomplete(stale_folders, report)
    return report


def _load_personal_tables(data: DataFolder) -> list[DataFrame]:
    return [
        plain.load(data.spark, data.path_of(t), TABLE_SCHEMAS[t])
        for t in PERSONAL_TABLES
    ]


def _count_rows_per_user(data: DataFolder, count_column: str) -> DataFrame:
    replies, transactions, uploads = _load_personal_tables(data)
    dfs_with_user_id = (
        replies.select("upload_id").join(uploads, "upload_id", "left"),
        transactions,
        uploads,
    )
    counts = (
        df.groupBy(lit(table).alias("table_name"), "user_id").agg(
            count("*").alias(count_column)
        )
        for table, df in zip(PERSONAL_TABLES, dfs_with_user_id)
    )
    return reduce(DataFrame.union, counts)
