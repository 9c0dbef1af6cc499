from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators.correlation import correlation_matrix, label_correlation
from riskloom.operators.distributions import (
    density_histogram,
    histogram,
    kernel_density,
)
from riskloom.operators.ranking import top_k_per_group
from riskloom.operators.reshape import create_small_dataframe
from riskloom.operators.sketches import estimate_distinct
from tests.support.comparing import assert_rows_equal
from tests.support.frames import make_feature_frame


def get_bin_counts(spark, values):
    return [
        row["row_count"]
        for row in histogram(make_feature_frame(spark, {"x": values})).collect()
    ]


def test_last_bin_includes_upper_edge(spark):
    assert get_bin_counts(spark, [*range(11), None]) == [1] * 9 + [2]


def test_bin_assignment_uses_exact_arithmetic(spark):
    # The doubles nearest to 0.3 and 0.7 lie just below those edges, and the one nearest to 0.1 just above.
    assert get_bin_counts(spark, [0, 0.1, 0.3, 0.7, 1]) == [
        1,
        1,
        1,
        0,
        0,
        0,
        1,
        0,
        0,
        1,
    ]


def test_constant_column_uses_middle_bin_and_all_null_column_has_no_bins(spark):
    assert get_bin_counts(spark, [365243] * 3) == [0, 0, 0, 0, 0, 3, 0, 0, 0, 0]
    assert get_bin_counts(spark, [None]) == []


@pytest.mark.parametrize(
    ("values", "bins"), [([5] * 23 + [0, 9], 5), ([*range(30), 10**6], 50), ([4], 1)]
)
def test_density_histogram_has_unit_area(spark, values, bins):
    rows = density_histogram(
        create_small_dataframe(spark, zip(values), "x int"), "x"
    ).collect()
    assert len(rows) == bins
    assert sum(
        row["density"] * (row["upper"] - row["lower"]) for row in rows
    ) == pytest.approx(1)


def test_kernel_density_equals_mean_of_gaussian_kernels(spark):
    values = np.array([1.0, 1.0, 1.0, 2.5, 9.0])
    curves = kernel_density(
        make_feature_frame(spark, {"x": [*values, None], "constant": [3] * 6})
    ).toPandas()
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(1 - 3 * bandwidth, 9 + 3 * bandwidth, 100)
    expected = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
        axis=1
    ) / (bandwidth * math.sqrt(2 * math.pi))
    np.testing.assert_allclose(
        curves.sort_values("point")[["x", "density"]], np.column_stack([grid, expected])
    )


def test_correlation_is_null_for_constant_column_or_single_row(spark):
    columns = {
        "x": [1, 2, 3] + [None] * 95,
        "constant": [0.1] * 98,
        "single": [1] + [None] * 97,
    }
    features = make_feature_frame(spark, columns, y=[2, 4, 6] + [100] * 95)
    assert_rows_equal(
        label_correlation(features, "y"),
        [("x", 3, 1.0), ("constant", 98, None), ("single", 1, None)],
    )


def test_correlation_matrix_uses_pairwise_complete_rows(spark):
    columns = {
        "a": [1, 2, 4, None, 9],
        "b": [3, None, 1, 0, 2],
        "c": [None, 5, 5, 6, 5],
    }
    pdf = pd.DataFrame(columns, dtype=float)
    corr = pdf.corr()
    pair_counts = pdf.notna().astype(int).T @ pdf.notna().astype(int)
    expected = [
        (
            a,
            b,
            int(pair_counts[a][b]),
            None if pd.isna(corr[a][b]) else float(corr[a][b]),
        )
        for a in columns
        for b in columns
    ]
    assert_rows_equal(correlation_matrix(make_feature_frame(spark, columns)), expected)


def test_approximate_distinct_count_is_within_tolerance(spark):
    df = spark.range(200_000).selectExpr(
        "id",
        "element_at(array(0D, -0D, NULL), int(id % 3) + 1) AS zeros",
        "element_at(array('', 'a', 'A', 'a '), int(id % 4) + 1) AS text",
        "string(NULL) AS nothing",
    )
    counts_by_column = {
        name: counts for name, *counts in estimate_distinct(df).collect()
    }
    assert counts_by_column.pop("id") == [200_000, pytest.approx(200_000, rel=0.03)]
    assert counts_by_column == {
        "zeros": [133_334, 1],
        "text": [200_000, 4],
        "nothing": [0, 0],
    }


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group_handles_large_and_small_groups(spark, k):
    df = spark.range(5000).selectExpr("id", "id < 2 AS is_small")
    expected = [(4999 - i, False, i + 1) for i in range(k)] + [
        (1, True, 1),
        (0, True, 2),
    ]
    assert_rows_equal(top_k_per_group(df, "is_small", [F.desc("id")], k), expected)
