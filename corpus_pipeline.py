"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema; ``sf_dir`` is the data directory, which contains the
benchmark table. See the operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillroll.folders import make_work_folder
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tillroll.llm.packing import pack_examples
from tillroll.llm.quality import drop_low_quality_documents, build_language_profiles
from tillroll.llm.queries import piece_checksums
from tillroll.llm.repeats import RepeatRule, remove_repeats
from tillroll.llm.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language."""
    return drop_low_quality_documents(docs, build_language_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of at least 200 bytes, keeping the first occurrence.

    Drops documents that end up null or blank and recomputes ``n_chars``.
    """
    deduplicated_df = remove_repeats(docs, RepeatRule(min_bytes=200, keep_first=True))
    non_blank_df = deduplicated_df.filter(col("text").rlike(r"\S"))
    return non_blank_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a row per document chunk, with its token ids and position in a 1,024-token sequence."""
    return piece_checksums(pack_examples(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage's output is written as Parquet under ``out_dir`` (by default a new directory in
    ``spark.checkpoint.dir``) and read back as the input of the next stage.
    """
    base_dir = out_dir or make_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{base_dir}/{name}")
    return docs
