"""Aggregate a child table into one row of features per parent key.

All statistics and segments are computed in a single aggregation. Every statistic has a fixed-size
aggregation buffer, so even a hot key with a third of all rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import double_array, quoted
from riskloom.operators.encoding import FeatureLayout, NullPolicy
from riskloom.operators.features import FEATURES_COL, FeatureFrame
from riskloom.operators.missing import SPARSE_THRESHOLD_PERCENT

Statistics = Mapping[str, Sequence[str]]
"""Maps each column name to the statistics to compute for it."""

_SUM_SQL = "sum(coalesce({x}, 0D)) {only}"
_MEAN_SQL = f"try_divide({_SUM_SQL}, count({{x}}) {{only}})"
# Merging partial aggregates leaves a tiny nonzero variance for equal values. Zero it, or scaling would amplify it.
_VARIANCE_SQL = f"if(var_samp({{x}}) {{only}} < pow(1E-15 * {_MEAN_SQL}, 2), 0D, var_samp({{x}}) {{only}})"

# Nulls are ignored. The sum is 0 if all values are null, and null if there are no matching rows.
_NUMERIC_STATISTICS = {
    "sum": _SUM_SQL,
    "mean": _MEAN_SQL,
    "min": "min({x}) {only}",
    "max": "max({x}) {only}",
    "var": _VARIANCE_SQL,
    "std": f"sqrt({_VARIANCE_SQL})",
}

# An encoded column holds 0 and either 1 or -1, so all its statistics can be derived from the sum and row count.
_ENCODED_SUM_SQL = "double(sum(coalesce({x}, 0)))"
_ENCODED_VARIANCE_SQL = f"try_divide(abs({_ENCODED_SUM_SQL}) * (count(1) - abs({_ENCODED_SUM_SQL})) / count(1), count(1) - 1)"
_ENCODED_STATISTICS = {
    "sum": _ENCODED_SUM_SQL,
    "mean": f"{_ENCODED_SUM_SQL} / count(1)",
    "var": _ENCODED_VARIANCE_SQL,
    "std": f"sqrt({_ENCODED_VARIANCE_SQL})",
}

_LOW_FANOUT_THRESHOLD = 10
# A hot key exceeds both this row count and this fraction of all rows. The fraction bounds the number of hot keys.
_HOT_KEY_MIN_ROWS = 10_000
_HOT_KEY_MIN_FRACTION = 0.001


def build_numeric_aggregates(
    statistics: Statistics, prefix: str = "", where: str | None = None
) -> dict[str, str]:
    """Build SQL aggregates named `<prefix><column>_<statistic>`, optionally filtered by `where`."""
    filter_clause = f"FILTER (WHERE {where})" if where else ""
    return {
        f"{prefix}{name}_{statistic}": _NUMERIC_STATISTICS[statistic].format(
            x=f"double({quoted(name)})", only=filter_clause
        )
        for name, column_statistics in statistics.items()
        for statistic in column_statistics
    }


def aggregate_by(
    child_df: DataFrame, parent_key: str, aggregates: Mapping[str, str]
) -> DataFrame:
    """Return one row per non-null `parent_key`, with a column for each named SQL aggregate."""
    return _group_by_parent(
        child_df,
        parent_key,
        [f"{sql} AS {quoted(name)}" for name, sql in aggregates.items()],
    )


def _group_by_parent(
    child_df: DataFrame, parent_key: str, agg_exprs: Sequence[str]
) -> DataFrame:
    return (
        child_df.where(F.isnotnull(parent_key))
        .groupBy(parent_key)
        .agg(*map(F.expr, agg_exprs))
    )


def _repartition_if_low_fanout(child_df: DataFrame, parent_key: str) -> DataFrame:
    """Repartition by `parent_key` if there are few rows per key on average, salting hot keys to avoid skew.

    Otherwise, rows scattered across partitions would each get their own aggregation buffer. A buffer with the
    statistics of several segments is much larger than an input row and slower to merge.
    """
    counts_df = aggregate_by(child_df, parent_key, {"children": "count(1)"})
    key_count, row_count, max_fanout = counts_df.agg(
        F.count("*"), F.sum("children"), F.max("children")
    ).first()
    if not key_count or row_count > _LOW_FANOUT_THRESHOLD * key_count:
        return child_df
    hot_key_threshold = max(_HOT_KEY_MIN_ROWS, _HOT_KEY_MIN_FRACTION * row_count)
    if max_fanout <= hot_key_threshold:
        return child_df.repartition(parent_key)
    hot_keys = [
        key
        for key, _ in counts_df.where(F.col("children") > hot_key_threshold).collect()
    ]
    return child_df.repartition(
        parent_key,
        F.when(
            F.col(parent_key).isin(hot_keys), F.xxhash64(*map(quoted, child_df.columns))
        ),
    )


@dataclass(frozen=True)
class Segment:
    """Statistics to compute over the child rows where `column` equals `value`. Sparse columns are not dropped."""

    prefix: str
    column: str
    value: str
    statistics: Statistics


def _with_segment_flags(
    child_df: DataFrame, segments: Sequence[Segment]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the flagged rows and segment aggregates. One flag column per segment avoids repeated string comparisons."""
    flags, aggregates = {}, {}
    for segment in segments:
        flag_col = f"in_segment_{len(flags)}"
        flags[flag_col] = F.col(quoted(segment.column)).eqNullSafe(segment.value)
        aggregates |= build_numeric_aggregates(
            segment.statistics, f"{segment.prefix}_", where=flag_col
        )
    return child_df.withColumns(flags), aggregates


def aggregate_segments(
    child_df: DataFrame, parent_key: str, segments: Sequence[Segment]
) -> DataFrame:
    """Compute `<prefix>_<column>_<statistic>` per non-null `parent_key`, or null if it has no rows in the segment."""
    flagged_df, aggregates = _with_segment_flags(child_df, segments)
    return aggregate_by(flagged_df, parent_key, aggregates)


@dataclass(frozen=True)
class RollupConfig:
    """Rollup settings for a child table: statistics to compute, null encoding policy and sparsity threshold."""

    numeric_statistics: tuple[str, ...] = ("sum", "mean", "max", "var")
    encoded_statistics: tuple[str, ...] = ("sum", "mean")
    nulls: NullPolicy = NullPolicy.AS_LEVEL
    sparse_percent: float = SPARSE_THRESHOLD_PERCENT


def roll_up(
    child_df: DataFrame,
    parent_key: str,
    child_key: str,
    prefix: str,
    config: RollupConfig = RollupConfig(),
    segments: Sequence[Segment] = (),
) -> FeatureFrame:
    """Aggregate every usable column of `child_df` for each non-null `parent_key`.

    Sparse columns are dropped and string columns are encoded, based on all input rows. The features are, in
    order: `<prefix>_<column>_<statistic>`, `<prefix>_<child_key>` (the count of non-null `child_key` values,
    including duplicates), and the aggregates of the `segments`.
    """
    layout = FeatureLayout.fit(
        child_df, (parent_key, child_key), config.nulls, config.sparse_percent
    )
    aggregates = build_numeric_aggregates(
        dict.fromkeys(layout.numeric, config.numeric_statistics), f"{prefix}_"
    )
    for name, sql in layout.encoder.definitions().items():
        for statistic in config.encoded_statistics:
            aggregates[f"{prefix}_{name}_{statistic}"] = _ENCODED_STATISTICS[
                statistic
            ].format(x=sql)
    aggregates[f"{prefix}_{child_key}"] = f"count({quoted(child_key)})"
    if segments:
        child_df = _repartition_if_low_fanout(child_df, parent_key)
    flagged_df, segment_aggregates = _with_segment_flags(child_df, segments)
    aggregates |= segment_aggregates
    features_expr = f"{double_array(aggregates.values())} AS {FEATURES_COL}"
    return FeatureFrame(
        _group_by_parent(flagged_df, parent_key, [features_expr]), tuple(aggregates)
    )
