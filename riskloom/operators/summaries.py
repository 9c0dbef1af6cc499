"""Descriptive statistics, with one result row per column."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted, text_literal
from riskloom.operators.columns import numeric_columns
from riskloom.operators.features import FeatureFrame
from riskloom.operators.outliers import OutlierBounds
from riskloom.operators.quantiles import QUARTILES, exact_quantiles
from riskloom.operators.reshape import ATTRIBUTE_COL, VALUE_COL, create_small_dataframe
from riskloom.operators.sketches import sketch_quantiles


def describe(features: FeatureFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each feature (`attribute`)."""
    agg_funcs = (F.count, F.avg, F.stddev_samp, F.min, F.max)
    stats = features.per_feature(
        *(agg_func(VALUE_COL) for agg_func in agg_funcs)
    ).collect()
    quartiles = exact_quantiles(
        features, QUARTILES, {name: count for name, count, *_ in stats}
    )
    return create_small_dataframe(
        features.frame.sparkSession,
        [
            (name, count, mean, std, minimum, *quartiles[name], maximum)
            for name, count, mean, std, minimum, maximum in stats
        ],
        f"{ATTRIBUTE_COL} string, value_count bigint, mean double, std double,"
        "min double, p25 double, p50 double, p75 double, max double",
    )


def describe_approx(features: FeatureFrame, rank_error: float) -> DataFrame:
    """Return the count, min, max and approximate quartiles of each feature, in two passes regardless of data size.

    `outlier_count` is exact for the outlier bounds derived from the returned quartiles.
    """
    sketch_rows = sketch_quantiles(features, QUARTILES, rank_error).collect()
    quartiles = {
        features.names[slot]: estimates or [None] * 3
        for slot, _, estimates in sketch_rows
    }
    bounds = OutlierBounds.around(
        {name: (q1, q3) for name, (q1, _, q3) in quartiles.items()}
    )
    stats_df = features.per_feature(
        F.count(VALUE_COL),
        F.min(VALUE_COL),
        F.max(VALUE_COL),
        F.count_if(bounds.is_outlier(features.names)),
    )
    return create_small_dataframe(
        features.frame.sparkSession,
        [
            (name, count, minimum, *quartiles[name], maximum, outlier_count)
            for name, count, minimum, maximum, outlier_count in stats_df.collect()
        ],
        f"{ATTRIBUTE_COL} string, value_count bigint,"
        "min double, p25 double, p50 double, p75 double, max double, outlier_count bigint",
    )


def value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value of a column with its `row_count` and its `share` of the non-null rows."""
    non_null_df = df.where(F.isnotnull(column))
    counts_df = non_null_df.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts_df.withColumn(
        "share", F.try_divide("row_count", F.lit(non_null_df.count()))
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Compute control totals for reconciling a copy of a table with its source.

    Every column gets `row_count` and `missing_count`. Numeric columns also get `min_value` and `max_value`,
    and all others get their total `text_length` in code points.
    """
    numeric_cols = numeric_columns(df)

    def build_metrics(name: str) -> dict[str, str]:
        value = quoted(name)
        is_numeric = name in numeric_cols
        return {
            "row_count": "count(1)",
            "missing_count": f"count(1) - count({value})",
            "min_value": f"double(min({value}))" if is_numeric else "double(NULL)",
            "max_value": f"double(max({value}))" if is_numeric else "double(NULL)",
            "text_length": (
                "bigint(NULL)" if is_numeric else f"coalesce(sum(length({value})), 0)"
            ),
        }

    return _profile_columns(df, build_metrics)


def _profile_columns(
    df: DataFrame, build_metrics: Callable[[str], Mapping[str, str]]
) -> DataFrame:
    """Compute type-specific SQL aggregates for every column in a single pass, returning one row per `attribute`."""

    def build_struct(name: str) -> str:
        fields = {ATTRIBUTE_COL: text_literal(name), **build_metrics(name)}
        return (
            f"struct({', '.join(f'{sql} AS {field}' for field, sql in fields.items())})"
        )

    profile_df = df.selectExpr(
        f"array({', '.join(map(build_struct, df.columns))}) AS entries"
    )
    return profile_df.select(F.inline_outer("entries"))
