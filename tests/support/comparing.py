"""Helpers for comparing Spark results with DuckDB or pure-Python reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB, with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: Sequence) -> tuple:
    """Return a key that sorts by non-float columns first, so that floating-point error cannot misalign rows."""
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, (float, list, type(None)))
    ]
    return repr(exact_values), [
        (0, 0.0) if v is None else (1, float(f"{v:.7g}"))
        for v in row
        if isinstance(v, float | None)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not _values_match(list(a), list(b))
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result_df` has the same column names, types and rows as the DuckDB result for `sql`."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_rows_equal(table_to_rows(actual), table_to_rows(expected))


def pairwise_auc(labels: Sequence[int], scores: Sequence[float | None]) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair, ignoring null and NaN scores."""
    class_scores = [
        [s for s, y in zip(scores, labels) if y == label and s is not None and s == s]
        for label in (1, 0)
    ]
    concordances = [
        (p > n) + (p == n) / 2 for p in class_scores[0] for n in class_scores[1]
    ]
    return sum(concordances) / len(concordances) if concordances else None
