"""Helpers for safely building Spark SQL expression strings.

Operators that apply one formula to hundreds of columns build it as a SQL string. This takes a single JVM
call, whereas the Column API makes one for every node of every expression.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ELEMENTS_PER_METHOD = 50


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Build a SQL string literal, hex-encoded so that quotes, backslashes and `${...}` are not interpreted."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Build a SQL array from the expressions, casting each to `element_type`."""
    elements = ", ".join(f"CAST({sql} AS {element_type})" for sql in expressions)
    return (
        f"array({elements})" if elements else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def double_array(expressions: Collection[str]) -> str:
    """Build a SQL array of doubles that evaluates efficiently for any number of expressions.

    Whole-stage code generation puts all elements into one method, and the JVM never JIT-compiles a method
    larger than 8 KB. Concatenating an empty array produced by a higher-order function disables whole-stage
    code generation for this operator only, so its code is split into small methods.
    """
    array_sql = array_of(expressions, "double")
    if len(expressions) <= _ELEMENTS_PER_METHOD:
        return array_sql
    return f"concat({array_sql}, filter({array_of([], 'double')}, unused -> false))"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array, possibly nested, that the optimiser folds into a single literal."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
