from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from riskloom.operators.features import FeatureFrame, to_column_name
from riskloom.operators.reshape import create_small_dataframe, union_with_tag
from riskloom.operators.stacking import validate_row_counts, find_mismatched_columns
from tests.support.comparing import assert_rows_equal
from tests.support.frames import make_feature_frame, collect_features
from tests.support.odd_tables import EDGE_CASE_LEVELS

EDGE_CASE_NAMES = [
    f"sector_{level}" for level in [*EDGE_CASE_LEVELS, "x" * 300, "x" * 301]
]


def test_column_names_are_sanitized_and_unique():
    columns = [to_column_name(name) for name in EDGE_CASE_NAMES]
    assert len(set(columns)) == len(EDGE_CASE_NAMES)
    assert all(re.fullmatch(r"[a-z0-9_]{1,100}", column) for column in columns)
    assert to_column_name("amt_credit_sum") == "amt_credit_sum"


def test_wide_format_round_trip_preserves_features(spark):
    values = {name: [float(index), None] for index, name in enumerate(EDGE_CASE_NAMES)}
    features = make_feature_frame(spark, values)
    assert (
        collect_features(FeatureFrame.from_wide(features.wide(), features.names))
        == values
    )


def test_features_can_be_selected_reordered_and_mapped(spark):
    features = make_feature_frame(spark, {"a": [1], "b": [None], "c": [3]})
    assert list(collect_features(features.select({"c", "a"})).items()) == [
        ("a", [1]),
        ("c", [3]),
    ]
    assert list(collect_features(features.arrange(["c", "a"])).items()) == [
        ("c", [3]),
        ("a", [1]),
    ]
    assert collect_features(features.map(F.coalesce, {"c": 0, "b": 7, "a": 0})) == {
        "a": [1],
        "b": [7],
        "c": [3],
    }
    with pytest.raises(ValueError, match="lacks the features"):
        features.select(["d"])


def test_widen_left_joins_features_and_rejects_duplicate_names(spark):
    left = make_feature_frame(spark, {"a": [1, 2]})
    right = make_feature_frame(spark, {"b": [9, 8, 7], "c": [6, 5, 4]}).where(
        F.col("id") > 0
    )
    assert collect_features(left.widen([right], "id")) == {
        "a": [1, 2],
        "b": [None, 8],
        "c": [None, 5],
    }
    with pytest.raises(ValueError, match="occur twice"):
        left.widen([left], "id")


@pytest.mark.parametrize("spoilt", [math.inf, -math.inf, math.nan])
def test_non_finite_value_raises_with_feature_name(spark, spoilt):
    valid_values = {"a": [1e308, None], "b": [None, None]}
    assert (
        collect_features(make_feature_frame(spark, valid_values).require_finite())
        == valid_values
    )
    with pytest.raises(Exception, match="Features are not finite: c"):
        make_feature_frame(
            spark, valid_values | {"c": [0, spoilt]}
        ).require_finite().long(["id"]).collect()


def test_per_feature_reports_all_features_of_empty_frame(spark):
    assert_rows_equal(
        make_feature_frame(spark, {"a": [], "b": []}).per_feature(F.count("value")),
        [("a", 0), ("b", 0)],
    )


def test_keys_and_label_are_excluded_from_features(spark):
    df = create_small_dataframe(
        spark, [(1, 0, 2.5, "x")], "id int, label int, amount double, note string"
    )
    assert FeatureFrame.of_numeric(
        df, exclude=["id", "label"], carry=["id", "label"]
    ).names == ("amount",)


def test_row_count_validation_rejects_union_with_missing_row(spark):
    sources = {1: spark.range(3), 0: spark.range(0)}
    union_df = union_with_tag(sources, "tag")
    assert validate_row_counts(union_df, "tag", sources) == {1: 3, 0: 0}
    with pytest.raises(ValueError, match="Stacking changed the rows"):
        validate_row_counts(union_df.where("id > 0"), "tag", sources)


def test_finds_missing_columns_and_type_mismatches(spark):
    left = create_small_dataframe(spark, [], "a int, b int, c int, y int")
    right = create_small_dataframe(spark, [], "A int, b double")
    assert find_mismatched_columns(left, right, ignore=["y"]) == ["b", "c"]
