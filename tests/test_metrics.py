from __future__ import annotations

import numpy as np
import pytest

from riskloom.learning.metrics import (
    auc_per_feature,
    confusion_aggregates,
    exact_auc,
    predicted_class,
    approx_auc_per_feature,
)
from riskloom.operators.features import FeatureFrame
from riskloom.operators.reshape import create_small_dataframe
from tests.support.comparing import assert_rows_equal, pairwise_auc
from tests.support.frames import make_feature_frame


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small inputs span several range partitions, as they do at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_auc_gives_half_credit_for_ties(spark):
    scored_df = create_small_dataframe(
        spark,
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (1, None)],
        "y int, score double",
    )
    assert_rows_equal(exact_auc(scored_df, "score", "y"), [(2, 2, 0.875)])


def test_auc_across_range_partitions_matches_pairwise_auc(spark, uncoalesced):
    rng = np.random.default_rng(3)
    y = (rng.random(300) < 0.3).astype(int)
    columns = {
        "smooth": (y + rng.normal(size=300)).tolist(),
        "tied": np.where(
            rng.random(300) < 0.4, -0.0, np.round(y + rng.normal(size=300))
        ).tolist(),
        "one_class": [1.0 if label else None for label in y],
        "none": [None] * 300,
    }
    actual_df = auc_per_feature(make_feature_frame(spark, columns, y=y), "y").select(
        "attribute", "auc"
    )
    assert_rows_equal(
        actual_df, [(name, pairwise_auc(y, scores)) for name, scores in columns.items()]
    )


def test_approx_auc_is_within_tolerance_on_skewed_columns(spark):
    df = spark.range(150_000).selectExpr(
        "int(id % 50 = 0) AS y", "pmod(xxhash64(id), 1000003) / 1000003D AS u"
    )
    feature_exprs = {
        "heavy_tail": "exp(80 * (u + 0.2 * y))",
        "mostly_marker": "if(u < 0.7, 365243, u - 0.1 * y)",
        "one_class": "if(y = 1, u, NULL)",
    }
    features = FeatureFrame.compute(df, feature_exprs, ["y"])
    exact = auc_per_feature(features, "y").collect()
    approx = approx_auc_per_feature(features, "y", 0.002).collect()
    expected = {
        name: [*counts, pytest.approx(auc, abs=0.002)] for name, *counts, auc in exact
    }
    assert {name: metrics for name, *metrics in approx} == expected


def test_probability_at_threshold_predicts_negative_class(spark):
    rows = [(1, 0.9), (0, 0.6), (0, 0.5), (1, 0.5), (0, 0.1), (1, None)]
    scored_df = create_small_dataframe(spark, rows, "y int, probability double")
    assert_rows_equal(
        scored_df.agg(*confusion_aggregates(predicted_class(), "y")),
        [(1, 1, 2, 1, 0.6)],
    )
