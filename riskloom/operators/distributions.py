"""Histograms and kernel density estimates."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.features import FeatureFrame
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.reshape import (
    ATTRIBUTE_COL,
    SLOT_COL,
    VALUE_COL,
    lookup_by_slot,
    lookup_slot_name,
    create_small_dataframe,
)

DEFAULT_BINS = 10
MAX_AUTOMATIC_BINS = 50
CURVE_POINTS = 100

# Number of bandwidths by which the KDE grid extends past each end of the data range.
_KDE_MARGIN_BANDWIDTHS = 3


def histogram(table: FeatureFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Compute an equal-width histogram over each feature's range: `bin`, `lower`, `upper`, `row_count`.

    Bins include their lower edge, and the last bin also includes its upper edge. Empty bins are returned too.
    A constant feature's range is padded by 0.5 on each side, and a feature with no non-null values has no bins.
    """
    ranges = (
        table.cells()
        .groupBy(SLOT_COL)
        .agg(F.min(VALUE_COL), F.max(VALUE_COL))
        .collect()
    )
    edges_by_slot = {
        slot: _compute_bin_edges(low, high, bins)
        for slot, low, high in ranges
        if low is not None
    }
    inner_edges = (
        [_ceil_to_double(edge) for edge in edges_by_slot.get(slot, [])[1:-1]]
        for slot in range(len(table.names))
    )
    bin_index_sql = (
        " + ".join(f"int({VALUE_COL} >= inner_edges[{i}])" for i in range(bins - 1))
        or "0"
    )
    bin_counts_df = (
        table.cells()
        .where(F.isnotnull(VALUE_COL))
        .withColumn("inner_edges", lookup_by_slot(inner_edges, "array<double>"))
        .selectExpr(SLOT_COL, f"{bin_index_sql} AS bin")
        .groupBy(SLOT_COL, "bin")
        .count()
    )
    bin_counts = {
        (slot, bin_index): count for slot, bin_index, count in bin_counts_df.collect()
    }
    return create_small_dataframe(
        table.frame.sparkSession,
        [
            (
                table.names[slot],
                i,
                float(edges[i]),
                float(edges[i + 1]),
                bin_counts.get((slot, i), 0),
            )
            for slot, edges in sorted(edges_by_slot.items())
            for i in range(bins)
        ],
        f"{ATTRIBUTE_COL} string, bin int, lower double, upper double, row_count bigint",
    )


def _compute_bin_edges(low: float, high: float, bins: int) -> list[Fraction]:
    margin = Fraction(1, 2) if low == high else 0
    start = Fraction(low) - margin
    stop = Fraction(high) + margin
    return [start + (stop - start) * i / bins for i in range(bins + 1)]


def _ceil_to_double(edge: Fraction) -> float:
    """Round `edge` up to the nearest double, so that `>=` comparisons give the same result as with the exact edge."""
    nearest = float(edge)
    return nearest if nearest >= edge else math.nextafter(nearest, math.inf)


def density_histogram(
    df: DataFrame, column: str, max_bins: int = MAX_AUTOMATIC_BINS
) -> DataFrame:
    """Compute the `histogram` of one column, with a `density` normalized to unit area.

    The bin width follows the Freedman-Diaconis rule. If the interquartile range is zero, the number of bins is
    the square root of the non-null count.
    """
    table = FeatureFrame.of_columns(df, [column])
    count = df.agg(F.count(column)).first()[0]
    bins = 1
    if count:
        low, q1, q3, high = exact_quantiles(table, (0, 0.25, 0.75, 1), {column: count})[
            column
        ]
        bin_width = 2 * (q3 - q1) / math.cbrt(count)
        bins = min(
            max_bins,
            math.ceil((high - low) / bin_width) if bin_width else math.isqrt(count),
        )
    density = F.try_divide("row_count", count * (F.col("upper") - F.col("lower")))
    return histogram(table, bins).drop(ATTRIBUTE_COL).withColumn("density", density)


def kernel_density(table: FeatureFrame, points: int = CURVE_POINTS) -> DataFrame:
    """Compute a Gaussian KDE per feature (`attribute`) with Scott's rule bandwidth: `point`, `x`, `density`.

    Values are pre-aggregated, so each distinct value is evaluated once and weighted by its count. Features with
    fewer than two distinct values are omitted.
    """
    stats_df = (
        table.cells()
        .groupBy(SLOT_COL)
        .agg(*(f(VALUE_COL) for f in (F.count, F.stddev_samp, F.min, F.max)))
    )
    grids: list[dict[str, float] | None] = [None] * len(table.names)
    for slot, count, stddev, low, high in stats_df.collect():
        if low != high:
            bandwidth = stddev * count**-0.2
            start = low - _KDE_MARGIN_BANDWIDTHS * bandwidth
            stop = high + _KDE_MARGIN_BANDWIDTHS * bandwidth
            area = count * bandwidth * math.sqrt(2 * math.pi)
            grids[slot] = {
                "start": start,
                "step": (stop - start) / (points - 1),
                "h": bandwidth,
                "area": area,
            }
    return (
        table.cells()
        .groupBy(SLOT_COL, VALUE_COL)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "grid",
            lookup_by_slot(
                grids, "struct<start: double, step: double, h: double, area: double>"
            ),
        )
        .where(F.isnotnull(VALUE_COL) & F.isnotnull("grid"))
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS point")
        .selectExpr("*", "grid.start + point * grid.step AS x")
        .groupBy(SLOT_COL, "point", "x")
        .agg(
            F.expr(
                f"sum(copies * exp(-0.5D * pow((x - {VALUE_COL}) / grid.h, 2)) / grid.area) AS density"
            )
        )
        .select(lookup_slot_name(table.names), "point", "x", "density")
    )
