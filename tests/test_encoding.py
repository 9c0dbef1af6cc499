from __future__ import annotations

import json
from dataclasses import asdict

import pytest
from pyspark.sql import functions as F

from riskloom.operators.encoding import (
    CategoryEncoder,
    FeatureLayout,
    NullPolicy,
    encode_by_first_appearance,
)
from riskloom.operators.features import FeatureFrame
from riskloom.operators.missing import (
    drop_sparse_columns,
    missing_counts,
    nan_to_null,
    with_missing_percentages,
)
from riskloom.operators.reshape import create_small_dataframe
from tests.support.comparing import assert_rows_equal
from tests.support.frames import collect_features

AS_LEVEL = NullPolicy.AS_LEVEL
APART = NullPolicy.APART


def make_category_df(spark, values):
    return create_small_dataframe(spark, enumerate(values), "id int, c string")


def encode(spark, fit_values, transform_values, null_policy):
    encoder = CategoryEncoder.fit(
        make_category_df(spark, fit_values), ["c"], null_policy
    )
    return collect_features(
        FeatureFrame.compute(
            make_category_df(spark, transform_values), encoder.definitions(), ["id"]
        )
    )


@pytest.mark.parametrize(
    ("values", "nulls", "expected"),
    [
        (["Y", "N", "Y"], AS_LEVEL, {"c": [1, 0, 1]}),
        (["Y", None], AS_LEVEL, {"c": [1, 0]}),
        (["A", None], AS_LEVEL, {"c": [0, 1]}),
        (["Y", None], APART, {"c": [0, -1]}),
        (["MISSING", "N", None], AS_LEVEL, {"c": [0, 1, 0]}),
        (
            ["Y", "N", None],
            AS_LEVEL,
            {"c_Y": [1, 0, 0], "c_N": [0, 1, 0], "c_MISSING": [0, 0, 1]},
        ),
        (
            ["a", "A", "a "],
            AS_LEVEL,
            {"c_a": [1, 0, 0], "c_A": [0, 1, 0], "c_a ": [0, 0, 1]},
        ),
        (
            ["a", "b", "c"],
            APART,
            {"c_a": [1, 0, 0], "c_b": [0, 1, 0], "c_c": [0, 0, 1], "c_nan": [0, 0, 0]},
        ),
    ],
)
def test_encoding(spark, values, nulls, expected):
    assert encode(spark, values, values, nulls) == expected


@pytest.mark.parametrize("nulls", list(NullPolicy))
def test_unseen_level_encodes_as_null_or_all_zero_indicators(spark, nulls):
    assert encode(spark, ["Y", "N"], ["new", None], nulls) == {"c": [None, None]}
    assert all(
        values == [0]
        for values in encode(spark, ["a", "b", "c"], ["new"], nulls).values()
    )


def test_missing_level_is_configurable(spark):
    encoder = CategoryEncoder.fit(
        make_category_df(spark, ["MISSING", "N", None]), ["c"], missing_level="unknown"
    )
    assert list(encoder.definitions()) == ["c_MISSING", "c_N", "c_unknown"]


def test_high_cardinality_column_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="c alone has 12"):
        CategoryEncoder.fit(
            make_category_df(spark, [str(n) for n in range(12)]), ["c"], max_levels=11
        )


def test_first_appearance_encoding_respects_sort_order(spark):
    codes_df = encode_by_first_appearance(
        make_category_df(spark, ["Y", "Y", None]), ["c"], ["id"], -F.col("id")
    )
    assert_rows_equal(codes_df, [(0, "c", 1, 0), (1, "c", 1, 0), (2, "c", 0, -1)])
    assert_rows_equal(
        encode_by_first_appearance(
            make_category_df(spark, ["Y", "N", None]), ["c"], ["id"], F.col("id")
        ),
        [],
    )


def test_nan_counts_as_missing_but_empty_string_does_not(spark):
    df = create_small_dataframe(
        spark, [(1.0, ""), (float("nan"), ""), (None, "x")], "`a.b` double, t string"
    )
    profile_df = with_missing_percentages(missing_counts(nan_to_null(df)))
    assert_rows_equal(profile_df, [("a.b", 3, 2, 66.67, False), ("t", 3, 0, 0.0, True)])


def test_layout_excludes_sparse_columns_and_round_trips_through_json(spark):
    rows = [
        (None, 1.0, 1.0, "x", "a"),
        (None, 2.0, 2.0, "y", None),
        (None, 3.0, None, None, "b"),
    ]
    rows += [(None, None, None, None, "c")] * 2
    df = create_small_dataframe(
        spark, rows, "id int, dense double, sparse double, note string, kind string"
    )
    assert drop_sparse_columns(df, protect=["id"]).columns == ["id", "dense", "kind"]
    layout = FeatureLayout.fit(df, ["id"], APART)
    assert list(layout.definitions()) == [
        "dense",
        "kind_a",
        "kind_b",
        "kind_c",
        "kind_nan",
    ]
    assert FeatureLayout.from_dict(json.loads(json.dumps(asdict(layout)))) == layout
