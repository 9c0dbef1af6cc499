"""Outlier detection with Tukey's rule: flag values more than 1.5 interquartile ranges below Q1 or above Q3."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.features import FeatureFrame
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.reshape import (
    ATTRIBUTE_COL,
    VALUE_COL,
    lookup_by_slot,
    lookup_slot_name,
)

IQR_MULTIPLIER = 1.5

# Prevents floating-point error from flagging a value that lies exactly on a bound.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OutlierBounds:
    """Lower and upper outlier bounds for each feature with at least one non-null value."""

    lower: dict[str, float]
    upper: dict[str, float]

    @classmethod
    def fit(cls, features: FeatureFrame) -> OutlierBounds:
        """Compute the bounds from each feature's exact quartiles."""
        return cls.around(exact_quantiles(features, (0.25, 0.75)))

    @classmethod
    def around(cls, quartiles: Mapping[str, Sequence[float | None]]) -> OutlierBounds:
        """Compute the bounds from the given first and third quartiles of each feature."""
        valid_quartiles = {
            name: pair for name, pair in quartiles.items() if None not in pair
        }
        return cls(
            {
                name: q1 - IQR_MULTIPLIER * (q3 - q1)
                for name, (q1, q3) in valid_quartiles.items()
            },
            {
                name: q3 + IQR_MULTIPLIER * (q3 - q1)
                for name, (q1, q3) in valid_quartiles.items()
            },
        )

    def is_outlier(self, names: Sequence[str]) -> Column:
        """Return whether `value` is an outlier, for long-format rows of the named features. Nulls are not outliers."""
        lower = lookup_by_slot(map(self.lower.get, names))
        upper = lookup_by_slot(map(self.upper.get, names))
        excess = F.greatest(lower - F.col(VALUE_COL), F.col(VALUE_COL) - upper)
        return F.coalesce(excess > _TOLERANCE, F.lit(False))


def mask_outliers(features: FeatureFrame) -> DataFrame:
    """Return the features in long format with `attribute` and `is_outlier`, setting `value` to null for outliers."""
    flagged_df = features.cells().withColumn(
        "is_outlier", OutlierBounds.fit(features).is_outlier(features.names)
    )
    masked_value = F.when(~F.col("is_outlier"), F.col(VALUE_COL)).alias(VALUE_COL)
    return flagged_df.select(
        *features.carried,
        lookup_slot_name(features.names, ATTRIBUTE_COL),
        masked_value,
        "is_outlier",
    )
