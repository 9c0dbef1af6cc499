"""Gradient boosting hyperparameter presets for the scoring jobs."""

from __future__ import annotations

from riskloom.learning.boosting import BoostingSettings

# Shallow trees with no shrinkage, for a quick performance baseline and to see where overfitting starts.
FIXED_ROUNDS = BoostingSettings(rounds=100, learning_rate=1.0, max_depth=3)

# Single model trained on the standard features.
EARLY_STOPPING = BoostingSettings(
    rounds=5000,
    learning_rate=0.02,
    max_depth=8,
    max_leaves=40,
    feature_share=0.8,
    row_share=0.9,
    patience=100,
)

# Single model trained on the exploratory features.
EXPLORATORY = BoostingSettings(
    rounds=5000,
    learning_rate=0.01,
    max_depth=7,
    max_leaves=48,
    feature_share=0.8,
    row_share=0.9,
    patience=100,
)

# Used by each model in the production ensemble. The non-round values come from a hyperparameter search.
ENSEMBLE = BoostingSettings(
    rounds=2000,
    learning_rate=0.02,
    max_depth=8,
    max_leaves=48,
    feature_share=0.9497036,
    row_share=0.8715623,
    min_leaf_weight=39.3259775,
    patience=100,
)
ENSEMBLE_FOLDS = 5
