"""Expressions for recoding categorical codes and sentinel values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted, text_literal


def sentinel_to_null(column: str, sentinel: float) -> Column:
    """Replace a numeric missing-value sentinel with null."""
    return F.nullif(quoted(column), F.lit(sentinel))


def recode(column: str, mapping: Mapping[str, int]) -> Column:
    """Map string codes to integers. An unmapped or null value fails the job with an error that reports the value."""
    when_clauses = " ".join(
        f"WHEN {text_literal(code)} THEN {number}" for code, number in mapping.items()
    )
    error_prefix = text_literal(
        f"{column} must be one of {', '.join(mapping)}, but is "
    )
    error_expr = (
        f"raise_error(concat({error_prefix}, coalesce({quoted(column)}, 'null')))"
    )
    return F.expr(f"CASE {quoted(column)} {when_clauses} ELSE {error_expr} END")
