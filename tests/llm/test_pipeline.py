"""Tests for the corpus pipeline on synthetic data with one targeted case per stage."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.builders import to_sorted_tuples
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    make_df,
    generate_prose,
    with_conflicting_columns,
)


def write_corpus(spark, data_dir, rows, benchmark_texts):
    metadata_columns = {
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    docs_df = documents(spark, rows).withColumns(metadata_columns)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_df(
        spark, enumerate(benchmark_texts), item_id=pa.int64(), text=pa.string()
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df


def test_each_stage_removes_only_its_target_case(spark, tmp_path):
    rng = Random(1)
    texts = {doc_id: generate_prose(rng, 200) for doc_id in range(30)}
    benchmark_text = generate_prose(rng, 30)
    unique_prefix = generate_prose(rng, 150)
    texts |= {
        30: None,
        31: "too short",
        32: generate_prose(rng, 200).upper(),
        33: texts[1],
        34: apply_random_edits(rng, texts[2], 1),
        35: f"{unique_prefix}\n{texts[3][:500]}",
        36: f"{generate_prose(rng, 100)} {apply_random_edits(rng, benchmark_text, 2)}",
    }
    rows = [(doc_id, text, "en" if doc_id else None) for doc_id, text in texts.items()]
    docs_df = write_corpus(spark, tmp_path, [*rows, rows[4]], [benchmark_text])
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert [
        [doc_id for (doc_id,) in to_sorted_tuples(df, "doc_id")] for df in stage_dfs
    ] == [
        sorted([*range(30), 4, 33, 34, 35, 36]),
        [*range(30), 35, 36],
        [*range(30), 35, 36],
        [*range(30), 35],
    ]
    expected = [
        *((doc_id, texts[doc_id]) for doc_id in range(30)),
        (35, f"{unique_prefix}\n"),
    ]
    assert to_sorted_tuples(stage_dfs[-1], "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]
    fully_packed_df = pieces_df.groupBy("doc_id").agg(
        F.sum("length") == F.max("doc_tokens")
    )
    assert to_sorted_tuples(fully_packed_df) == [
        (doc_id, True) for doc_id, _ in expected
    ]


@pytest.mark.parametrize(("stage", "n_rows"), list(enumerate([4, 6, 4, 7, None])))
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, stage, n_rows
):
    rng = Random(2)
    rows = [
        (1, None),
        (2, ""),
        (2, " "),
        (None, generate_prose(rng, 30)),
        (3, generate_prose(rng, 40_000)),
    ]
    rows += [(4, generate_prose(rng, 60))] * 2
    docs_df = with_conflicting_columns(
        write_corpus(spark, tmp_path, rows, [None, generate_prose(rng, 20)])
    )
    result_df = corpus_pipeline.STAGES[stage][1](spark, docs_df, str(tmp_path))
    results = result_df.collect()
    if n_rows is None:
        assert sum(row.start == 0 for row in results) == len(rows)
    else:
        assert len(results) == n_rows and result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(results)


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
