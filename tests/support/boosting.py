"""Helpers for building a small synthetic training matrix and comparing boosters."""

from __future__ import annotations

import numpy as np

from tests.support.frames import make_feature_frame


def make_labelled_matrix(spark):
    """Build a matrix with label `y`, informative features `a`, `b` and `c`, and a constant feature `flat`."""
    rng = np.random.default_rng(5)
    a = rng.normal(size=1200)
    b = (rng.random(1200) < 0.2).astype(float)
    c = rng.poisson(1, 1200).astype(float)
    y = (rng.random(1200) < 1 / (1 + np.exp(1 - a - b * c))).astype(int)
    return make_feature_frame(
        spark, {"a": a, "flat": np.zeros(1200), "b": b, "c": c}, y=y
    ).checkpoint()


def get_booster_state(booster):
    trees = [
        (list(tree.splits()), tree.model.values.tolist())
        for tree in booster.at_last_round().trees
    ]
    return booster.features, booster.offset, trees, booster.validation_curve
