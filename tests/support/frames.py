"""Helpers for building small DataFrames and reading CSV outputs with pandas."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from riskloom.operators.features import FEATURES_COL, FeatureFrame
from riskloom.operators.reshape import create_small_dataframe
from riskloom.sources.outputs import get_published_path


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def make_feature_frame(
    spark: SparkSession,
    columns: dict[str, Sequence],
    num_partitions: int = 3,
    **extra_columns: Sequence[int],
) -> FeatureFrame:
    """Build a FeatureFrame from lists of values, with the row index as `id` and optional extra integer columns."""
    vectors = [
        [None if value is None else float(value) for value in row]
        for row in zip(*columns.values())
    ]
    rows = zip(
        range(len(vectors)),
        *(map(int, values) for values in extra_columns.values()),
        vectors,
    )
    ddl = ", ".join(
        [
            "id bigint",
            *(f"{name} int" for name in extra_columns),
            f"{FEATURES_COL} array<double>",
        ]
    )
    return FeatureFrame(
        create_small_dataframe(spark, rows, ddl).coalesce(num_partitions),
        tuple(columns),
    )


def collect_features(feature_frame: FeatureFrame) -> dict[str, list]:
    """Collect each feature's values in `id` order. This is the inverse of `make_feature_frame`."""
    vectors = [row[FEATURES_COL] for row in feature_frame.frame.orderBy("id").collect()]
    return {
        name: [vector[i] for vector in vectors]
        for i, name in enumerate(feature_frame.names)
    }


def collect_column(feature_frame: FeatureFrame, column: str) -> np.ndarray:
    return np.array(
        [
            value
            for _, value in sorted(feature_frame.frame.select("id", column).collect())
        ]
    )


def read_published_csv(spark: SparkSession, output_dir: Path) -> pd.DataFrame:
    files = sorted(Path(get_published_path(spark, str(output_dir))).glob("*.csv"))
    parts = [pd.read_csv(file, float_precision="round_trip") for file in files]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def fit_logistic_newton(x: np.ndarray, y: np.ndarray, loss_weight: float) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method and return the weights followed by the intercept."""
    design = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(design.shape[1])
    penalty_mask = np.append(np.ones(x.shape[1]), 0)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = loss_weight * (design.T * (p * (1 - p))) @ design + np.diag(
            penalty_mask
        )
        weights -= np.linalg.solve(
            hessian, loss_weight * design.T @ (p - y) + penalty_mask * weights
        )
    return weights
