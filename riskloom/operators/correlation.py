"""Pearson correlations computed over pairwise-complete observations."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import array_literal
from riskloom.operators.features import FEATURES_COL, FeatureFrame
from riskloom.operators.outliers import OutlierBounds
from riskloom.operators.reshape import ATTRIBUTE_COL, VALUE_COL


def pearson(x: Column, y: Column) -> Column:
    """Return an aggregate expression for the correlation over rows where both columns are non-null.

    The result is null if there are fewer than two such rows or either column is constant. Constant columns are
    detected by comparing min and max, because rounding error can leave their computed variance nonzero.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(both_vary, F.when(F.abs(r) > 1, F.signum(r)).otherwise(r))


def label_correlation(
    table: FeatureFrame, label: str, name: str = ATTRIBUTE_COL
) -> DataFrame:
    """Return each feature's correlation `r` with the passthrough column `label`, and its sample size `pair_count`."""
    pair_count = F.count(F.when(F.isnotnull(label), F.col(VALUE_COL))).alias(
        "pair_count"
    )
    return table.per_feature(
        pair_count, pearson(F.col(VALUE_COL), F.col(label)).alias("r"), name=name
    )


def correlation_without_outliers(table: FeatureFrame, label: str) -> DataFrame:
    """Return each feature's correlation with `label` before and after masking its outliers, and the `shift` in `r`."""
    raw_value, target = F.col(VALUE_COL), F.col(label)
    masked_value = F.when(~OutlierBounds.fit(table).is_outlier(table.names), raw_value)
    correlations_df = table.per_feature(
        F.count(raw_value).alias("count_before"),
        F.count(masked_value).alias("count_after"),
        pearson(raw_value, target).alias("r_before"),
        pearson(masked_value, target).alias("r_after"),
        name=ATTRIBUTE_COL,
    )
    return correlations_df.withColumn("shift", F.col("r_after") - F.col("r_before"))


def correlation_matrix(table: FeatureFrame) -> DataFrame:
    """Return `pair_count` and `r` for every ordered pair of features (`attribute_a`, `attribute_b`).

    Runs in a single pass, but the cost is quadratic in the number of features, so filter them first.
    Only the upper triangle is computed and then mirrored, so the matrix is exactly symmetric.
    """
    upper_triangle = [
        {"a": a, "b": b}
        for a, b in combinations_with_replacement(range(len(table.names)), 2)
    ]
    a = F.col("a")
    b = F.col("b")
    names = array_literal(table.names, "string")
    x = F.col(FEATURES_COL)[a]
    y = F.col(FEATURES_COL)[b]
    return (
        table.frame.select(
            FEATURES_COL,
            F.inline(array_literal(upper_triangle, "struct<a: int, b: int>")),
        )
        .groupBy(a, b)
        .agg(F.regr_count(x, y).alias("pair_count"), pearson(x, y).alias("r"))
        .selectExpr(
            "inline(array_distinct(array(struct(a, b), struct(b AS a, a AS b))))",
            "pair_count",
            "r",
        )
        .select(
            names[a].alias("attribute_a"),
            names[b].alias("attribute_b"),
            "pair_count",
            "r",
        )
    )
