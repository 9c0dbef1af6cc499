from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators.features import FeatureFrame
from riskloom.operators.outliers import mask_outliers
from riskloom.operators.quantiles import QUARTILES, exact_medians, exact_quantiles
from riskloom.operators.reshape import create_small_dataframe
from riskloom.operators.selection import SORT_LIMIT, select_values_at_ranks
from riskloom.operators.sketches import sketch_quantiles
from riskloom.operators.summaries import describe_approx
from tests.support.frames import make_feature_frame


@pytest.mark.parametrize("sort_limit", [60, 10_000])
def test_rank_selection_matches_full_sort(spark, sort_limit):
    rng = np.random.default_rng(1)
    groups = {
        0: rng.normal(size=1500),
        1: np.where(rng.random(1500) < 1 / 3, 0.0, rng.standard_cauchy(1500)),
        2: rng.integers(0, 2, 1000).astype(float),
        4: np.full(300, 7.5),
        5: np.array([3.0]),
    }
    rows = [
        (slot, value)
        for slot, values in groups.items()
        for value in [*values.tolist(), None]
    ] + [(9, 1.0)]
    ranks = {
        slot: {0, len(v) // 3, (len(v) - 1) // 2, len(v) // 2, len(v) - 1}
        for slot, v in groups.items()
    }
    sizes = {slot: len(values) for slot, values in groups.items()}
    actual = select_values_at_ranks(
        create_small_dataframe(spark, rows, "slot int, value double"),
        ranks,
        sizes,
        sort_limit,
    )
    assert actual == {
        slot: {rank: np.sort(groups[slot])[rank] for rank in ranks[slot]}
        for slot in groups
    }


def test_rank_selection_preserves_ids_beyond_double_precision(spark):
    ids_df = spark.range(2**62, 2**62 + 500).selectExpr("0 AS slot", "id AS value")
    assert select_values_at_ranks(ids_df, {0: [251]}, {0: 500}, sort_limit=50) == {
        0: {251: 2**62 + 251}
    }


def test_exact_quantiles_of_column_exceeding_sort_limit(spark):
    num_rows = 3 * SORT_LIMIT
    features = FeatureFrame.compute(
        spark.range(num_rows), {"squares": "pow(id * 7919 % 100003, 2)"}
    )
    expected = np.quantile((np.arange(num_rows) * 7919 % 100003.0) ** 2, QUARTILES)
    assert exact_quantiles(features, QUARTILES)["squares"] == pytest.approx(
        expected, rel=1e-14
    )


def test_medians_interpolate_and_skip_nulls(spark):
    features = make_feature_frame(
        spark,
        {"even": [1, 2, 4, 10, None], "odd": [5, 1, 9, None, None], "none": [None] * 5},
    )
    assert exact_medians(features) == {"even": 3, "odd": 5, "none": None}


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    columns = {
        "beyond": [1, 2, 3, 4, 100],
        "on": [0.1, 0.2, 0.3, 0.4, 0.7],
        "flag": [0, 0, 0, 0, 1],
        "none": [None] * 5,
    }
    rows = mask_outliers(make_feature_frame(spark, columns)).collect()
    assert len(rows) == 20
    assert {tuple(row) for row in rows if row["is_outlier"]} == {
        (4, "beyond", None, True),
        (4, "flag", None, True),
    }


def test_approx_quartiles_are_within_rank_error(spark):
    num_rows, rank_error = 120_000, 0.001
    features = FeatureFrame.compute(
        spark.range(num_rows), {"x": "pow(id * 7919 % 100003, 3)", "none": "NULL"}
    )
    summaries = {
        row["attribute"]: row for row in describe_approx(features, rank_error).collect()
    }
    values = (np.arange(num_rows) * 7919 % 100003.0) ** 3
    row = summaries["x"]
    for probability, quartile in zip(QUARTILES, (row["p25"], row["p50"], row["p75"])):
        assert (values < quartile).mean() <= probability + rank_error and (
            values > quartile
        ).mean() <= 1 - probability + rank_error
    assert (row["value_count"], row["min"], row["max"]) == (
        num_rows,
        values.min(),
        values.max(),
    )
    assert (
        row["outlier_count"]
        == (values > row["p75"] + 1.5 * (row["p75"] - row["p25"])).sum()
    )
    assert tuple(summaries["none"]) == ("none", 0, None, None, None, None, None, 0)


def count_sort_fallbacks(plan) -> int:
    """Count the tasks in an executed plan that fell back to sort-based aggregation."""
    node_type = plan.getClass().getSimpleName()
    metric = plan.metrics().get("numTasksFallBacked")
    if node_type == "AdaptiveSparkPlanExec":
        return count_sort_fallbacks(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_sort_fallbacks(plan.plan())
    child_fallbacks = sum(
        count_sort_fallbacks(plan.children().apply(index))
        for index in range(plan.children().size())
    )
    return child_fallbacks + (metric.get().value() if metric.isDefined() else 0)


def test_sketching_many_features_avoids_coalesce_and_sort_fallback(spark):
    features = FeatureFrame.compute(
        spark.range(0, 999, 1, 40), {f"x{n}": f"id + {n}" for n in range(150)}
    )
    medians_df = sketch_quantiles(features, [0.5], 0.001)
    assert sorted(map(tuple, medians_df.collect())) == [
        (n, 999, [499 + n]) for n in range(150)
    ]
    plan = medians_df._jdf.queryExecution().executedPlan()
    assert "Coalesce" not in plan.toString() and count_sort_fallbacks(plan) == 0
