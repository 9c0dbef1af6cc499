"""Detect, count and filter missing values."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import percentage
from riskloom.functions.recoding import sentinel_to_null
from riskloom.functions.sql_text import quoted
from riskloom.operators.columns import floating_columns
from riskloom.operators.reshape import SLOT_COL, lookup_slot_name

_log = logging.getLogger(__name__)

# A column is too sparse to use when its missing percentage, rounded to two decimals, reaches this threshold.
SPARSE_THRESHOLD_PERCENT = 60


def nan_to_null(frame: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns. Spark would otherwise treat NaN as the largest number."""
    float_cols = set(floating_columns(frame))
    return frame.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if name in float_cols
                else quoted(name)
            )
            for name in frame.columns
        )
    )


def marker_to_null(
    frame: DataFrame, columns: Iterable[str], sentinel: float
) -> DataFrame:
    """Replace a sentinel value with null in the given columns."""
    return frame.withColumns(
        {name: sentinel_to_null(name, sentinel) for name in columns}
    )


def missing_counts(frame: DataFrame) -> DataFrame:
    """Return one row per column with its name (`attribute`), the input `row_count` and its null count (`total`).

    This is a single global aggregation, so it also runs on a streaming DataFrame, with one row of state.
    """
    count_exprs = ", ".join(f"count({quoted(name)})" for name in frame.columns)
    return (
        frame.selectExpr(
            "count(1) AS row_count",
            f"CAST(array({count_exprs}) AS ARRAY<BIGINT>) AS counts",
        )
        .selectExpr("row_count", f"posexplode(counts) AS ({SLOT_COL}, present)")
        .select(
            lookup_slot_name(frame.columns),
            "row_count",
            F.expr("row_count - present AS total"),
        )
    )


def with_missing_percentages(
    counts_df: DataFrame, threshold: float = SPARSE_THRESHOLD_PERCENT
) -> DataFrame:
    """Add the missing percentage (`fraction`) and a below-threshold flag (`kept`) to the `missing_counts` output."""
    percentages_df = counts_df.withColumn(
        "fraction", percentage(F.col("total"), F.col("row_count"))
    )
    return percentages_df.withColumn(
        "kept", _is_below_threshold(F.col("fraction"), threshold)
    )


def is_dense_expr(
    null_count: Column, row_count: Column, threshold: float = SPARSE_THRESHOLD_PERCENT
) -> Column:
    """Return whether the rounded missing percentage is strictly below `threshold`, or false if there are no rows."""
    return _is_below_threshold(percentage(null_count, row_count), threshold)


def _is_below_threshold(missing_percent: Column, threshold: float) -> Column:
    return F.coalesce(missing_percent < threshold, F.lit(False))


def is_dense(
    null_count: int, row_count: int, threshold: float = SPARSE_THRESHOLD_PERCENT
) -> bool:
    """Apply the same check as `is_dense_expr` to counts already collected on the driver."""
    return (
        row_count > 0
        and float(round(Fraction(100 * null_count, row_count), 2)) < threshold
    )


def drop_sparse_columns(
    frame: DataFrame,
    protect: Collection[str] = (),
    threshold: float = SPARSE_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop sparse columns, counting nulls in a single pass. Columns in `protect` are never dropped."""
    candidates_df = frame.select(
        *(quoted(name) for name in frame.columns if name not in protect)
    )
    counts = missing_counts(candidates_df).collect()
    sparse_cols = [
        name
        for name, row_count, null_count in counts
        if not is_dense(null_count, row_count, threshold)
    ]
    if sparse_cols:
        _log.info("Dropping sparse columns: %s", ", ".join(sparse_cols))
    return frame.select(
        *(quoted(name) for name in frame.columns if name not in sparse_cols)
    )
