"""Test the classifiers on a synthetic dataset whose label depends on two of its five features."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.learning.boosting import Booster, BoostingSettings, find_best_round
from riskloom.learning.metrics import compute_calibration
from riskloom.operators.features import FeatureFrame
from tests.support.comparing import pairwise_auc
from tests.support.frames import collect_column, make_feature_frame

ROWS, FITTED = 4500, 3000
FEATURE_NAMES = ("strong", "flag", "noise", "coarse", "constant")
FAST_SETTINGS = BoostingSettings(rounds=6, learning_rate=0.3, max_depth=2)

_rng = np.random.default_rng(5)
X = np.column_stack(
    [
        _rng.normal(size=ROWS),
        _rng.choice([-1.0, 1.0], ROWS),
        _rng.normal(size=ROWS),
        _rng.integers(-2, 3, ROWS),
        np.zeros(ROWS),
    ]
)
Y = (_rng.random(ROWS) < 1 / (1 + np.exp(2.8 - 1.1 * X[:, 0] - 0.7 * X[:, 1]))).astype(
    int
)


def make_matrix(spark, labels=Y):
    return make_feature_frame(
        spark, dict(zip(FEATURE_NAMES, X.T)), y=labels
    ).checkpoint()


def get_training_split(matrix):
    return matrix.where(F.col("id") < FITTED)


def held_out(matrix):
    return matrix.where(F.col("id") >= FITTED)


def predict_probabilities(model, matrix):
    return collect_column(model.score(matrix), "probability")


@pytest.fixture(scope="module")
def matrix(spark):
    return make_matrix(spark)


@pytest.fixture(scope="module")
def booster(matrix):
    return Booster.fit(get_training_split(matrix), "y", FAST_SETTINGS)


def make_large_matrix(spark, num_rows):
    uniform_df = spark.range(num_rows).selectExpr(
        "id", *(f"pmod(xxhash64(id, {n}), 9973) / 9973D AS u{n}" for n in range(4))
    )
    labelled_df = uniform_df.selectExpr(
        "*", "int(u3 < 1 / (1 + exp(6 - 4 * u0 - 2 * u1))) AS y"
    )
    return FeatureFrame.of_columns(labelled_df, ["u0", "u1", "u2"], ["id", "y"])


def test_booster_is_calibrated_in_every_decile(spark):
    features = make_large_matrix(spark, 40_000)
    settings = BoostingSettings(
        rounds=200, learning_rate=0.02, max_depth=3, row_share=0.8, min_leaf_weight=10
    )
    scored_holdout = Booster.fit(
        features.where(F.col("id") < 20_000), "y", settings
    ).score(features.where(F.col("id") >= 20_000))
    deciles = (
        compute_calibration(scored_holdout.frame, "y", "id")
        .toPandas()
        .sort_values("tenth")
    )
    predicted = deciles["mean_probability"]
    assert deciles["row_count"].tolist() == [2000] * 10 and predicted.iloc[0] < 0.015
    assert (
        abs(deciles["default_rate"] - predicted)
        < 4 * np.sqrt(predicted * (1 - predicted) / 2000)
    ).all()


def test_shuffled_labels_give_chance_level_auc(spark):
    shuffled_labels = np.random.default_rng(0).permutation(Y)
    matrix = make_matrix(spark, shuffled_labels)
    scores = predict_probabilities(
        Booster.fit(get_training_split(matrix), "y", FAST_SETTINGS), held_out(matrix)
    )
    assert pairwise_auc(shuffled_labels[FITTED:], scores) == pytest.approx(0.5, abs=0.1)


def brute_force_tree_predictions(x, y, depth):
    """Return the positive rate of each row's leaf in a tree built by exhaustive split search."""

    def entropy(labels):
        return -sum(n * np.log(n / len(labels)) for n in np.bincount(labels) if n)

    candidate_splits = [
        column <= threshold for column in x.T for threshold in np.unique(column)
    ]
    valid_splits = [
        left_mask
        for left_mask in candidate_splits
        if 10 <= left_mask.sum() <= len(y) - 10
    ]
    predictions = np.full(len(y), y.mean())
    if depth and valid_splits and 0 < y.mean() < 1:
        left_mask = min(
            valid_splits, key=lambda mask: entropy(y[mask]) + entropy(y[~mask])
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = brute_force_tree_predictions(
                x[mask], y[mask], depth - 1
            )
    return predictions


def test_boosting_starts_from_base_rate_and_takes_newton_steps_with_shrinkage(matrix):
    flag_matrix = matrix.select(["flag"])
    base_rate = Y.mean()
    settings = BoostingSettings(rounds=12, learning_rate=0.1, max_depth=1, batch_step=0)
    margins = np.full(ROWS, np.log(base_rate / (1 - base_rate)))
    for _ in range(settings.rounds):
        p = 1 / (1 + np.exp(-margins))
        for mask in (X[:, 1] < 0, X[:, 1] > 0):
            margins[mask] += 0.1 * (Y - p)[mask].sum() / (p * (1 - p))[mask].sum()
    np.testing.assert_allclose(
        predict_probabilities(Booster.fit(flag_matrix, "y", settings), flag_matrix),
        1 / (1 + np.exp(-margins)),
    )


@pytest.mark.parametrize("weight", [30, 100, 1000])
def test_min_leaf_weight_is_enforced_on_small_datasets(matrix, weight):
    single_tree = Booster.fit(
        matrix,
        "y",
        replace(FAST_SETTINGS, rounds=1, max_depth=6, min_leaf_weight=weight),
    )
    _, leaf_sizes = np.unique(
        predict_probabilities(single_tree, matrix), return_counts=True
    )
    assert (
        leaf_sizes.min() * Y.var() >= weight if weight < 1000 else len(leaf_sizes) == 1
    )


def test_max_leaves_is_rounded_up_to_full_tree_depth():
    assert [
        replace(FAST_SETTINGS, max_depth=7, max_leaves=leaves).depth
        for leaves in (32, 40, 500, None)
    ] == [5, 6, 7, 7]


def test_auc_by_round_matches_truncated_booster(matrix):
    booster = Booster.fit(
        get_training_split(matrix),
        "y",
        replace(FAST_SETTINGS, rounds=50, learning_rate=0.01, row_share=0.5),
    )
    curve = booster.auc_by_round(held_out(matrix), "y")
    for num_rounds in (1, 2, 21, 40, 41, 50):
        scores = predict_probabilities(
            replace(booster, trees=booster.trees[:num_rounds]), held_out(matrix)
        )
        assert curve[num_rounds - 1] == pytest.approx(pairwise_auc(Y[FITTED:], scores))
    assert booster.auc_by_round(held_out(matrix), "y", after=33) == pytest.approx(
        curve[33:]
    )


@pytest.mark.parametrize(
    ("curve", "patience", "best"),
    [
        ([0.6, 0.7, 0.7, 0.7], 5, 2),
        ([0.7, 0.6, 0.8], 2, 3),
        ([0.7, 0.6, 0.6, 0.8], 2, 1),
        ([None, None, None], 1, 1),
    ],
)
def test_best_round_is_first_maximum_before_early_stopping(curve, patience, best):
    assert find_best_round(curve, patience) == best


def test_early_stopping_triggers_only_when_validation_auc_stops_improving(matrix):
    settings = BoostingSettings(rounds=1000, learning_rate=0.3, max_depth=2, patience=1)
    validated_on_train = Booster.fit(
        get_training_split(matrix),
        "y",
        settings.limited_to(10),
        get_training_split(matrix),
    )
    full_curve = Booster.fit(
        get_training_split(matrix), "y", settings.limited_to(10)
    ).auc_by_round(get_training_split(matrix), "y")
    assert (
        validated_on_train.rounds
        == find_best_round(full_curve, settings.patience)
        > 1 + settings.patience
    )
    assert validated_on_train.validation_curve == pytest.approx(
        full_curve[: validated_on_train.rounds + 1]
    )
    early_stopped = Booster.fit(
        get_training_split(matrix), "y", settings, held_out(matrix)
    )
    assert (
        early_stopped.rounds + 1
        == len(early_stopped.validation_curve)
        == early_stopped.at_last_round().rounds
        <= 12
    )
    assert early_stopped.validation_auc == pytest.approx(
        pairwise_auc(Y[FITTED:], predict_probabilities(early_stopped, held_out(matrix)))
    )


def test_split_counts_cover_every_split(booster):
    counts = booster.split_counts()
    assert sum(counts.values()) == sum(
        tree.model.numNodes() // 2 for tree in booster.trees
    )
    assert counts["constant"] == 0 and max(counts, key=counts.get) == "strong"


def test_save_and_load_preserves_predictions(spark, matrix, booster, tmp_path):
    truncated = replace(booster, trees=booster.trees[:4])
    truncated.save(spark, str(tmp_path))
    loaded = Booster.load(spark, str(tmp_path))
    np.testing.assert_array_equal(
        predict_probabilities(loaded, matrix), predict_probabilities(truncated, matrix)
    )
    with pytest.raises(ValueError, match="does not have the features"):
        loaded.score(matrix.arrange(FEATURE_NAMES[::-1]))
