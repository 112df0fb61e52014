"""Helpers for comparing a DataFrame with a DuckDB query over the same files."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.execute(sql)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the query result, checking column but not row order."""
    expected = run_sql(sql, data_dir)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    left, right = (
        sorted(map(_plain, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(left, right):
        assert _close(got, wanted), f"got {got!r}, expected {wanted!r}"
    assert len(left) == len(right), f"got {len(left)} rows, expected {len(right)}"


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(row: tuple) -> tuple[str, list[str]]:
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return (
        repr([0.0 if isinstance(value, float) else value for value in row]),
        rounded_floats,
    )


def _close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
