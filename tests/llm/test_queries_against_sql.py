"""Tests that queries with exact expected results match DuckDB on the same tables."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.builders import apply_random_edits, generate_prose
from tillroll.llm import queries, statements

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL, id="similar"
        ),
        pytest.param(
            queries.repeated_passages, statements.REPEATED_PASSAGES_SQL, id="repeated"
        ),
        pytest.param(
            queries.archived_pages, statements.ARCHIVED_PAGES_SQL, id="archived"
        ),
    ],
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    """Write synthetic edge-case texts as both documents and pages, and return the directory.

    Covers blank, very short, periodic, accented, duplicate and near-duplicate texts.
    """
    rng = Random(3)
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    article = generate_prose(rng, 300)
    passage = generate_prose(rng, 40)
    texts = [
        None,
        None,
        "",
        " \t\v",
        "One",
        "oNE",
        "one two",
        "É",
        "é",
        "a b",
        "ab" * 101,
    ]
    texts += [
        "x" * 200,
        "ñ" * 150,
        f"{passage}{passage[::-1]}",
        f"€{passage[::-1]} {passage}",
    ]
    texts += [
        article,
        article,
        *(apply_random_edits(rng, article, n_edits) for n_edits in range(1, 9)),
    ]
    ids = rng.sample(range(-50, 50), len(texts))
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"page_id": ids, "html": texts}), data_dir / "pages.parquet"
    )
    return str(data_dir)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir("sf0.01")), sql, sample_dir("sf0.01"))


@parametrize_queries
def test_matches_sql_on_edge_case_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
