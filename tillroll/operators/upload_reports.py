"""Ingestion reports on upload success rates and extraction reliability."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    floor,
    lit,
    octet_length,
    struct,
    to_date,
    try_element_at,
    when,
)

from tillroll.functions.amounts import money
from tillroll.functions.dates import seconds_between
from tillroll.functions.images import (
    digest,
    image_format,
    is_supported_image,
    rejection,
)
from tillroll.functions.ticket_json import decode_map
from tillroll.operators.replies import read_reply_log, with_status
from tillroll.scaling.medians import banded_lower_medians
from tillroll.scaling.reuse import materialize


def ingest_funnel(uploads: DataFrame, log: DataFrame) -> DataFrame:
    """Compute daily upload counts per stage, product name counts and median reply latency.

    ``named_lines`` minus ``distinct_names`` is the number of categorizer calls a daily cache saves.
    """
    validated = uploads.select(
        "upload_id",
        "uploaded_at",
        is_supported_image(col("filename"), col("content")).alias("admitted"),
    )
    has_reply = col("admitted") & (col("outcome") != "no_reply")
    is_published = col("admitted") & (col("outcome") == "ok")
    latency_seconds = seconds_between(col("uploaded_at"), col("replied_at"))
    upload_facts = materialize(
        validated.join(read_reply_log(log, "items.name"), "upload_id", "left").select(
            to_date("uploaded_at").alias("day"),
            "admitted",
            is_published.alias("published"),
            when(has_reply, latency_seconds).alias("wait"),
            when(is_published, col("items.name")).alias("names"),
        )
    )
    stage_counts = upload_facts.groupBy("day").agg(
        count("*").alias("uploads"),
        count_if("admitted").alias("admitted"),
        count("wait").alias("answered"),
        count_if("published").alias("published"),
    )
    name_counts = (
        upload_facts.select("day", explode_outer("names").alias("name"))
        .groupBy("day")
        .agg(
            count("name").alias("named_lines"),
            count_distinct("name").alias("distinct_names"),
        )
    )
    latencies = banded_lower_medians(
        upload_facts, ["day"], "wait", band=floor("wait")
    ).select("day", col("wait").cast("double").alias("median_wait_seconds"))
    return stage_counts.join(name_counts, "day").join(latencies, "day", "left")


def outcomes_by_source(
    uploads: DataFrame, log: DataFrame, meta_key: str = "channel"
) -> DataFrame:
    """Count uploads per final status, by detected image format and metadata field ``meta_key``."""
    content = col("content")
    validated = uploads.select(
        "upload_id",
        try_element_at(decode_map(col("meta")), lit(meta_key)).alias(meta_key),
        image_format(content).alias("format"),
        rejection(col("filename"), content).alias("rejection"),
    )
    joined = validated.join(
        log.dropDuplicates(["upload_id"]).hint("merge"), "upload_id", "left"
    )
    source_total = F.sum("uploads").over(Window.partitionBy(meta_key, "format"))
    return (
        with_status(joined, "total")
        .groupBy(meta_key, "format", "status")
        .agg(count("*").alias("uploads"))
        .withColumn("share", col("uploads") / source_total)
    )


def repeated_uploads(uploads: DataFrame, log: DataFrame) -> DataFrame:
    """Find duplicate uploads by content hash; ``agree`` flags whether their extractions match."""
    file_hashes = uploads.filter(octet_length("content") > 0).select(
        "upload_id", "user_id", digest(col("content")).alias("sha256")
    )
    summary = struct(
        "supermarket", "date", "time", money(col("total")), array_size("items")
    )
    extractions = read_reply_log(
        log, "supermarket", "date", "time", "total", "items.name"
    ).select("upload_id", when(col("outcome") == "ok", summary).alias("reading"))
    all_equal = F.min("reading") == F.max("reading")
    return (
        file_hashes.join(extractions, "upload_id", "left")
        .groupBy("sha256")
        .agg(
            count("*").alias("uploads"),
            count_distinct("user_id").alias("users"),
            F.min("upload_id").alias("first_upload_id"),
            count("reading").alias("readings"),
            when(count("reading") >= 2, all_equal).alias("agree"),
        )
        .filter("uploads >= 2")
    )
