"""Builders for small test corpora. All generated text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_FUNCTION_WORDS = "the of and to a in is that for it".split()
_SYLLABLES = "ba ke li mo nu pra ste vo wi zu dan fer gol hin jus".split()
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score n_words kept digest node component size words tokens start end row group count first "
    "content payload partition _key _match _fields _salt"
).split() + ["a.b c"]


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate sentences that mix pseudo-words with English function words."""
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        position, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + n_removed] = [f"x{rng.randrange(5)}"] * n_added
    return " ".join(words)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Build a DataFrame from tuples, using the given column names and Arrow types."""
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang``."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples of ``page_id``, ``url`` and ``html``."""
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with names that collide with the operators' or need quoting, and a map column."""
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


def assert_conflicting_columns_preserved(
    rows: Iterable, replaced: Iterable[str] = ()
) -> None:
    """Assert that columns from :func:`with_conflicting_columns` are intact, except ``replaced``."""
    names = set(CONFLICTING_COLUMN_NAMES).difference(replaced)
    assert all(
        row[name] == "mine" and row["tags"] == {"k": 1}
        for row in rows
        for name in names
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
