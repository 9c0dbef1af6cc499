"""Load the reference SQL statements used to cross-check job results on a single machine with DuckDB.

The statements live in the `sql` directories next to the jobs and expect a view named after each input table.
Within a statement, `{{name}}` includes another statement as a subquery, and `{{name table}}` also substitutes
`table` for `$input` in the included statement.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("riskloom.plans", "riskloom.streaming")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: (\S+?))?\}\}")


def _find_sql_files(name: str) -> list[Traversable]:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return [sql_file for sql_file in candidates if sql_file.is_file()]


def has_statement(name: str) -> bool:
    return bool(_find_sql_files(name))


def load_statement(name: str, input_table: str | None = None) -> str:
    """Return the SQL for statement `name` with its includes expanded recursively."""
    if not has_statement(name):
        raise KeyError(f"There is no SQL statement named {name}")
    sql = (
        _find_sql_files(name)[0]
        .read_text(encoding="utf-8")
        .replace("$input", input_table or "$input")
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(*match.groups())})", sql
    )
