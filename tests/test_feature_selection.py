"""Tests for selecting a subset of features from a FeatureFrame. All data is synthetic."""

from __future__ import annotations

import pytest

from tests.support.frames import make_feature_frame, collect_features

COLUMNS = {f"x{i}": [i, None if i % 3 else -i] for i in range(40)}


@pytest.mark.parametrize(
    "slots", [[], [0], [39], [0, 1, 2, 17, 38, 39], range(0, 24, 2), range(1, 40, 2)]
)
def test_select_preserves_values_and_nulls_for_any_subset(spark, slots):
    names = [f"x{i}" for i in slots]
    selected = make_feature_frame(spark, COLUMNS).select(set(names))
    assert list(collect_features(selected).items()) == [
        (name, COLUMNS[name]) for name in names
    ]
    assert {len(row["features"]) for row in selected.frame.collect()} == {len(names)}


def test_selecting_few_contiguous_ranges_avoids_per_element_filter(spark, capsys):
    make_feature_frame(spark, COLUMNS).checkpoint().select(
        set(COLUMNS) - {"x3", "x20", "x21"}
    ).frame.explain()
    plan = capsys.readouterr().out
    assert "Project" in plan and "lambdafunction" not in plan
