"""SQL statements that state what a query returns, for checking it.

Each lives in a `<query>.sql` file beside the module that computes the query.
They run in DuckDB with the input tables registered as views under their own
names, and serve as independent statements of the expected rows in tests.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_PACKAGE.rglob("*.sql"))}


def statement(name: str) -> str:
    return sql_files()[name].read_text()


def all_statements() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}
