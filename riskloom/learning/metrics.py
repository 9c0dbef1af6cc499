"""Binary classification metrics for a 0/1 label, computed for any number of groups at once."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted
from riskloom.operators.features import FEATURES_COL, FeatureFrame
from riskloom.operators.ranking import with_quantile_bucket
from riskloom.operators.reshape import (
    ATTRIBUTE_COL,
    SLOT_COL,
    VALUE_COL,
    lookup_slot_name,
    pad_slots_with_nulls,
)
from riskloom.operators.sketches import sketch_quantiles

PROBABILITY = "probability"
DECISION_THRESHOLD = 0.5


def predicted_class(probability_col: str = PROBABILITY) -> Column:
    """Return 1 where the probability exceeds the decision threshold, else 0."""
    return (F.col(probability_col) > DECISION_THRESHOLD).cast("int")


def confusion_aggregates(prediction: Column, label_col: str) -> list[Column]:
    """Return aggregate expressions for the confusion matrix counts and `accuracy`. Null predictions are skipped."""
    is_correct = prediction == F.col(label_col)
    return [
        F.count_if((prediction == 1) & is_correct).alias("true_positives"),
        F.count_if((prediction == 1) & ~is_correct).alias("false_positives"),
        F.count_if((prediction == 0) & is_correct).alias("true_negatives"),
        F.count_if((prediction == 0) & ~is_correct).alias("false_negatives"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    ]


def compute_calibration(scored_df: DataFrame, label_col: str, id_col: str) -> DataFrame:
    """Summarise defaults and predicted probabilities per decile (`tenth`), ranking rows by probability and then by id."""
    deciles_df = with_quantile_bucket(
        scored_df.select(id_col, label_col, PROBABILITY),
        [PROBABILITY, id_col],
        10,
        "tenth",
    )
    min_probability = F.min(PROBABILITY)
    max_probability = F.max(PROBABILITY)
    return deciles_df.groupBy("tenth").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(label_col) == 1).alias("defaults"),
        F.avg(label_col).alias("default_rate"),
        min_probability.alias("min_probability"),
        # Clamp the mean, since rounding error can push the mean of identical values outside [min, max].
        F.least(F.greatest(F.avg(PROBABILITY), min_probability), max_probability).alias(
            "mean_probability"
        ),
        max_probability.alias("max_probability"),
    )


def exact_auc(
    scored_df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `positives`, `negatives` and `auc` per group. AUC is the fraction of pairs where the positive scores higher.

    Ties count half, null scores are skipped, and `auc` is null if a class is absent. Pairs are never
    materialised. Rows are counted by score, the scores are range-partitioned and ranked in parallel,
    and only one summary row per range is sorted across partitions, so no task processes a whole group.
    """
    has_score = F.isnotnull(score_col)
    score_counts_df = scored_df.groupBy(*group_cols, score_col).agg(
        F.count_if(has_score & (F.col(label_col) == 1)).alias("positives"),
        F.count_if(has_score & (F.col(label_col) == 0)).alias("negatives"),
    )
    partitioned_df = score_counts_df.repartitionByRange(
        *group_cols, score_col
    ).withColumn("score_range", F.spark_partition_id())
    range_stats_df = _merge_score_ranges(
        _with_tie_credit(partitioned_df), [*group_cols, "score_range"], score_col
    )
    return _with_auc(_merge_score_ranges(range_stats_df, group_cols, "score_range"))


def _with_tie_credit(score_counts_df: DataFrame) -> DataFrame:
    return score_counts_df.withColumn(
        "wins", F.col("positives") / 2 * F.col("negatives")
    )


def _merge_score_ranges(
    ranges_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge ascending score ranges per group. A range's positives also outrank all negatives in preceding ranges."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_negatives = F.coalesce(
        F.sum("negatives").over(preceding_window), F.lit(0)
    ).cast("double")
    grouped = ranges_df.withColumn(
        "wins", F.col("wins") + F.col("positives") * preceding_negatives
    ).groupBy(*group_cols)
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives", "wins"))
    )


def _with_auc(merged_df: DataFrame) -> DataFrame:
    num_pairs = F.col("positives").cast("double") * F.col("negatives")
    return merged_df.withColumn("auc", F.try_divide("wins", num_pairs)).drop("wins")


def auc_per_feature(
    table: FeatureFrame, label_col: str, name_col: str = ATTRIBUTE_COL
) -> DataFrame:
    """Return the univariate `exact_auc` of each feature, using its value as the score."""
    values_df = pad_slots_with_nulls(table.cells(), len(table.names))
    return (
        exact_auc(values_df, VALUE_COL, label_col, [SLOT_COL])
        .select(lookup_slot_name(table.names, name_col), "*")
        .drop(SLOT_COL)
    )


def approx_auc_per_feature(
    table: FeatureFrame, label_col: str, max_error: float
) -> DataFrame:
    """Approximate `auc_per_feature` to within `max_error`, in one pass that shuffles only sketches. Counts are exact.

    Each class is represented by evenly spaced quantiles of its values. These approximate the class's
    CDF to within half of `max_error` regardless of skew, and so add at most that much error to the AUC.
    """
    num_quantiles = math.ceil(2 / max_error)
    class_exprs = {
        f"{slot} in class {label}": f"if({quoted(label_col)} = {label}, {FEATURES_COL}[{slot}], NULL)"
        for slot in range(len(table.names))
        for label in (0, 1)
    }
    probabilities = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    sketches_df = sketch_quantiles(
        FeatureFrame.compute(table.frame, class_exprs), probabilities, max_error / 4
    )
    quantiles_df = sketches_df.selectExpr(
        f"int({SLOT_COL} DIV 2) AS {SLOT_COL}",
        f"{SLOT_COL} % 2 = 1 AS is_positive",
        "value_count",
        f"explode_outer(quantiles) AS {VALUE_COL}",
    )
    is_positive = F.col("is_positive")
    feature_window = Window.partitionBy(SLOT_COL)
    class_filters = {"positive_rows": is_positive, "negative_rows": ~is_positive}
    class_sizes = {
        name: F.max(F.when(in_class, F.col("value_count"))).over(feature_window)
        for name, in_class in class_filters.items()
    }
    score_counts_df = (
        quantiles_df.withColumns(class_sizes)
        .groupBy(SLOT_COL, *class_filters, VALUE_COL)
        .agg(
            F.count_if(is_positive & F.isnotnull(VALUE_COL)).alias("positives"),
            F.count_if(~is_positive & F.isnotnull(VALUE_COL)).alias("negatives"),
        )
    )
    auc_df = _with_auc(
        _merge_score_ranges(
            _with_tie_credit(score_counts_df), [SLOT_COL, *class_filters], VALUE_COL
        )
    )
    return auc_df.select(lookup_slot_name(table.names), *class_filters, "auc").toDF(
        ATTRIBUTE_COL, "positives", "negatives", "auc"
    )
