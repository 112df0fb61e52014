"""Queries that run each corpus operator on its full input table in a data directory.

The directory contains the tables defined in :mod:`tillroll.llm.tables`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tillroll.folders import make_work_folder
from tillroll.llm.decontamination import flag_contamination
from tillroll.llm.html_text import extract_main_text
from tillroll.llm.jaccard_join import SimilarityConfig, link_documents
from tillroll.llm.language import identify_languages, train_language_model
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.packing import pack_examples
from tillroll.llm.quality import assess_quality, build_language_profiles
from tillroll.llm.repeats import RepeatRule, find_repeats
from tillroll.llm.tables import read_table
from tillroll.llm.toxicity import score_toxicity, train_toxicity
from tillroll.llm.web_archives import describe_records, read_archives, write_archives

TOXICITY_THRESHOLD = 0.3


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return link_documents(docs, SimilarityConfig(shingle_words=3, threshold=0.9))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's languages, with 20% of the documents held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", _held_out_flag(held_out), "lang_pred", "score", "languages"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all copies of repeated 200-byte substrings."""
    docs = read_table(spark, data_dir, "documents")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return find_repeats(docs, RepeatRule(min_bytes=200, keep_first=False)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark contamination, verbatim or edited, in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document mentions or applies."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess every document's quality against its language profile."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return assess_quality(docs, build_language_profiles(docs)).drop("text", "lang")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's placement."""
    return piece_checksums(
        pack_examples(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Return each packed piece's placement and ``ids``, with the CRC-32 of those ids."""
    checksum = crc32("ids").alias("ids_crc32")
    placement_cols = ["doc_tokens", "sequence_id", "offset"]
    return pieces.select("doc_id", "start", "length", checksum, *placement_cols, "ids")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as ZIP-packaged web archives, read them back, and return record metadata."""
    archive_dir = out_dir or make_work_folder(spark, "web-archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return describe_records(read_archives(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with 25% of the labels held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _held_out_flag(held_out), "score", predicted
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold.

    A null id yields null, which excludes the row from both the training and held-out sets.
    """
    return crc32(col("doc_id").cast("string")) % of == fold


def _held_out_flag(held_out: Column) -> Column:
    return coalesce(held_out, lit(False)).alias("held_out")
