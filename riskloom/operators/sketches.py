"""Approximate aggregates using bounded-size sketches, computed in one pass without shuffling raw values.

Each task builds sketches for all columns in a single aggregation. The sketches are merged in two stages,
first within a few dozen salt buckets and then across them, so no task receives the sketches of the entire scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import array_literal, quoted
from riskloom.operators.columns import floating_columns
from riskloom.operators.features import FEATURES_COL, FeatureFrame
from riskloom.operators.reshape import (
    ATTRIBUTE_COL,
    SLOT_COL,
    VALUE_COL,
    lookup_slot_name,
    unpack,
)

# Small enough for Spark to merge the buckets in memory even if they all land in one task.
_NUM_SALT_BUCKETS = 32
# 2^14 registers give distinct counts a standard error of 0.8%, using at most 16 KB per column.
_REGISTER_BITS = 14
# A KLL sketch of size k has a rank error of about 0.6 / k, so _RANK_MARGIN / k covers six standard deviations.
_RANK_MARGIN = 4
_SMALLEST_KLL, _LARGEST_KLL = 8, 65535


def _aggregate_in_two_stages(
    frame: DataFrame, aggregates: Sequence[str], merge_template: str
) -> DataFrame:
    """Return the `value` of each SQL aggregate by `slot`. `merge_template` is the SQL that merges partial results `{0}`."""
    grouped = frame.groupBy((F.spark_partition_id() % _NUM_SALT_BUCKETS).alias("lane"))
    partial_df = grouped.agg(F.expr(f"array({', '.join(aggregates)}) AS parts"))
    merge_exprs = (
        merge_template.format(f"parts[{slot}]") for slot in range(len(aggregates))
    )
    return unpack(
        partial_df.selectExpr(f"array({', '.join(merge_exprs)}) AS merged"),
        "merged",
        len(aggregates),
    )


def sketch_quantiles(
    features: FeatureFrame, probabilities: Sequence[float], rank_error: float
) -> DataFrame:
    """Return each feature's `slot`, exact `value_count` and approximate `quantiles`, accurate to within `rank_error`.

    The quantiles are null for an all-null feature. The sketch is randomised, so they vary between runs once a
    feature has more than a few thousand values.
    """
    sketch_size = max(math.ceil(_RANK_MARGIN / rank_error), _SMALLEST_KLL)
    if sketch_size > _LARGEST_KLL:
        raise ValueError(
            f"A sketch cannot promise a rank error below {_RANK_MARGIN / _LARGEST_KLL:.2g}"
        )
    sketch_exprs = [
        f"kll_sketch_agg_double({FEATURES_COL}[{slot}], {sketch_size})"
        for slot in range(len(features.names))
    ]
    merged_df = _aggregate_in_two_stages(
        features.frame, sketch_exprs, f"kll_merge_agg_double({{0}}, {sketch_size})"
    )
    sketch = F.col(VALUE_COL).cast("binary")
    count = F.kll_sketch_get_n_double(sketch)
    quantiles = F.when(
        count > 0,
        F.kll_sketch_get_quantile_double(
            sketch, array_literal(probabilities, "double")
        ),
    )
    return merged_df.select(
        SLOT_COL, count.alias("value_count"), quantiles.alias("quantiles")
    )


def estimate_distinct(frame: DataFrame) -> DataFrame:
    """Return each column's name (`attribute`), exact `value_count` and HyperLogLog `distinct_estimate`."""
    float_cols = floating_columns(frame)

    def build_aggregate(name: str) -> str:
        # Adding zero normalises -0.0 to 0.0. Hash first, as the sketch does not support doubles or empty strings.
        value = f"{quoted(name)} + 0D" if name in float_cols else quoted(name)
        sketch = f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {_REGISTER_BITS})"
        return f"struct(count({value}) AS size, {sketch} AS sketch)"

    merge_template = "struct(coalesce(sum({0}.size), 0) AS size, hll_sketch_estimate(hll_union_agg({0}.sketch)) AS estimate)"
    merged_df = _aggregate_in_two_stages(
        frame, list(map(build_aggregate, frame.columns)), merge_template
    )
    return merged_df.select(lookup_slot_name(frame.columns), f"{VALUE_COL}.*").toDF(
        ATTRIBUTE_COL, "value_count", "distinct_estimate"
    )
