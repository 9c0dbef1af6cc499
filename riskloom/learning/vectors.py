"""Shared classifier utilities: model matrix conversion for MLlib and NumPy, and the scoring interface."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.learning.metrics import PROBABILITY
from riskloom.operators.features import FEATURES_COL, FeatureFrame

VECTOR_COLUMN = "feature_vector"

_MIN_ROWS_PER_TASK = 2000
_ROWS_OF_A_FULL_TASK = 50_000


class Classifier(Protocol):
    def score(self, matrix: FeatureFrame, output: str = PROBABILITY) -> FeatureFrame:
        """Add each row's positive-class probability as the passthrough column `output`."""


def with_vector(matrix: FeatureFrame) -> DataFrame:
    """Return the matrix's DataFrame with an extra column holding the features as an MLlib vector."""
    return matrix.frame.withColumn(VECTOR_COLUMN, array_to_vector(F.col(FEATURES_COL)))


def by_feature(features: pa.Array) -> np.ndarray:
    """Convert a batch of feature arrays to shape (features, rows). Raises on null, NaN or infinite values."""
    values = features.flatten().to_numpy(zero_copy_only=False)
    if not np.isfinite(values).all():
        raise ValueError("A model matrix must not hold null, NaN or infinite values")
    return values.reshape(len(features), -1).T.copy()


def as_binary(rows: np.ndarray) -> pa.Array:
    """Serialise each row as one binary value, which Spark transfers much faster than an array."""
    binary_type = pa.binary(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(rows), [None, pa.py_buffer(rows.tobytes())]
    ).cast(pa.binary())


def from_binary(values: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """Deserialise the output of `as_binary` into a 2D array."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)


@dataclass(frozen=True)
class LabelCounts:
    rows: int
    positives: int

    @classmethod
    def of(cls, matrix: FeatureFrame, label_col: str) -> LabelCounts:
        return cls(
            *matrix.frame.agg(
                F.count(label_col), F.count_if(F.col(label_col) == 1)
            ).first()
        )

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.positives < self.rows

    @property
    def rate(self) -> float:
        return self.positives / self.rows

    def require_examples(self, num_features: int) -> LabelCounts:
        if not self.rows or not num_features:
            raise ValueError(
                f"Cannot fit a model on {self.rows} rows and {num_features} features"
            )
        return self


def require_examples(matrix: FeatureFrame, label_col: str) -> LabelCounts:
    """Return the label counts of a training matrix. Raises if it has no labelled rows or no features."""
    return LabelCounts.of(matrix, label_col).require_examples(len(matrix.names))


def checkpoint_deterministically(
    matrix: FeatureFrame, key_cols: Sequence[str]
) -> FeatureFrame:
    """Checkpoint a training matrix with a partitioning and sort order that depend only on its keys.

    Learners sample rows by position, so this ensures the same data gives the same model under any Spark
    configuration. Each task returns fixed-size statistics on every scan, so partition count and size both
    grow with the square root of the row count until partitions reach their target size.
    """
    num_rows = matrix.frame.count()
    num_partitions = 1 + max(
        math.isqrt(num_rows // _MIN_ROWS_PER_TASK), num_rows // _ROWS_OF_A_FULL_TASK
    )
    return replace(
        matrix,
        frame=matrix.frame.repartition(num_partitions, *key_cols).sortWithinPartitions(
            *key_cols
        ),
    ).checkpoint()
