"""Independent DuckDB SQL reference implementations that the tests compare with the plans.

Each file contains one query over the tables in a data directory. Queries may also use the typed
versions of those tables defined in ``_typed_tables.sql``.
"""

from importlib import resources


def with_typed_tables(query: str) -> str:
    """Prepend the typed table definitions to form one statement that needs only the raw tables."""
    return f"{_read_sql_file('_typed_tables')}\nSELECT * FROM (\n{query.strip()}\n)"


def load_statement(name: str) -> str:
    """Load the query in ``<name>.sql`` as an executable statement."""
    return with_typed_tables(_read_sql_file(name))


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
