from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.learning.preparation import MedianImputer, Preprocessor, StandardScaler
from riskloom.learning.splits import in_holdout, stratified_fold
from riskloom.operators.reshape import create_small_dataframe
from tests.support.frames import make_feature_frame, collect_features

TRAIN_FILTER = "is_train = 1"


def test_imputer_computes_medians_from_training_rows_only(spark):
    features = make_feature_frame(
        spark,
        {"x": [1, 3, None, 100, None], "new": [None] * 3 + [1, 2]},
        is_train=[1, 1, 1, 0, 0],
    )
    assert collect_features(
        MedianImputer.fit(features.where(F.expr(TRAIN_FILTER))).apply(features)
    ) == {"x": [1, 3, 2, 100, 2]}


def test_scaler_uses_population_stddev_and_only_centres_constant_features(spark):
    features = make_feature_frame(
        spark,
        {"x": [1, 3, None, 5], "constant": [0.1, 0.1, 0.1, 3.1]},
        is_train=[1, 1, 1, 0],
    )
    scaled = collect_features(
        StandardScaler.fit(features.where(F.expr(TRAIN_FILTER))).apply(features)
    )
    assert scaled == {"x": [-1, 1, None, 3], "constant": [0, 0, 0, 3]}


@pytest.mark.parametrize("median_error", [0.0, 0.001])
def test_preprocessor_matches_imputation_followed_by_scaling(spark, median_error):
    columns = {
        "gappy": [1e9 + 1, None, 1e9 + 2, 1e9 + 9, None, 7, None],
        "constant": [0.1, None, 0.1, 0.1, None, 5, 5],
        "sparse": [1, 2, None, None, None, None, None],
    }
    features = make_feature_frame(spark, columns, is_train=[1] * 5 + [0] * 2)
    preprocessed = collect_features(
        Preprocessor.fit(features, "is_train", median_error=median_error).apply(
            features
        )
    )
    imputed = np.array(
        [1e9 + 2 if value is None else value for value in columns["gappy"]]
    )
    assert preprocessed == {
        "gappy": pytest.approx(
            (imputed - imputed[:5].mean()) / imputed[:5].std(), rel=1e-6
        ),
        "constant": [0, 0, 0, 0, 0, 4.9, 4.9],
    }


def test_holdout_is_uniform_twenty_percent_and_independent_of_partitioning(spark):
    split_df = spark.range(7_000_000, 7_020_000).withColumn("held", in_holdout("id"))
    fractions_df = split_df.groupBy(F.col("id") < 7_010_000, F.col("id") % 2).agg(
        F.avg(F.col("held").cast("int"))
    )
    assert [fraction for *_, fraction in fractions_df.collect()] == pytest.approx(
        [0.2] * 4, abs=0.02
    )
    repartitioned_df = (
        spark.range(7_000_000, 7_020_000)
        .repartition(5)
        .withColumn("held", in_holdout("id"))
    )
    assert split_df.exceptAll(repartitioned_df).isEmpty()


@pytest.mark.parametrize(
    ("negatives", "positives", "folds"),
    [(10, 5, 5), (23, 2, 5), (31, 0, 10), (0, 0, 5)],
)
def test_stratified_folds_are_equal_sized_id_ranges_per_class(
    spark, negatives, positives, folds
):
    ids_by_class = {
        0: [2**60 + 3 * n for n in range(negatives)],
        1: [2**60 + 3 * n + 1 for n in range(positives)],
    }
    df = create_small_dataframe(
        spark,
        [(key, y) for y, ids in ids_by_class.items() for key in reversed(ids)],
        "id long, y int",
    )
    actual = dict(df.select("id", stratified_fold(df, "id", "y", folds)).collect())
    assert actual == {
        key: folds * rank // len(ids)
        for ids in ids_by_class.values()
        for rank, key in enumerate(ids)
    }
