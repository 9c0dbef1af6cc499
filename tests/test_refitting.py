"""Test refitting on a feature subset, which reuses the binned rows of the first fit. All data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskloom.learning.boosting import Booster, BoostingSettings, BoostingDataset
from riskloom.plans.matrix import ModelData
from riskloom.sources.schemas import APPLICANT_ID_COL, IS_TRAIN_COL, LABEL_COL
from tests.support.boosting import get_booster_state, make_labelled_matrix

SETTINGS = BoostingSettings(
    rounds=4,
    learning_rate=0.05,
    max_depth=3,
    feature_share=0.8,
    row_share=0.9,
    patience=4,
)


@pytest.fixture(scope="module")
def data(spark):
    passthrough_columns = {
        IS_TRAIN_COL: F.lit(1),
        APPLICANT_ID_COL: F.col("id"),
        LABEL_COL: F.col("y"),
    }
    return ModelData.prepare(
        make_labelled_matrix(spark).carrying(**passthrough_columns)
    ).for_learning()


def test_refit_on_feature_subset_matches_fit_from_scratch(data):
    dataset = BoostingDataset.of(data.fitting, LABEL_COL, SETTINGS.seed, data.holdout)
    subset = data.select({"c", "a"})
    refit = Booster.fit_examples(dataset.select({"c", "a"}), SETTINGS)
    assert get_booster_state(refit) == get_booster_state(
        Booster.fit(subset.fitting, LABEL_COL, SETTINGS, subset.holdout)
    )
    with pytest.raises(ValueError, match="lack the features"):
        dataset.select({"a", "unknown"})
    with pytest.raises(ValueError, match="0 features"):
        dataset.select(())
