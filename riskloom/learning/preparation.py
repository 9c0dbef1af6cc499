"""Feature preprocessing: median imputation and standardisation, both fitted on training rows."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from riskloom.operators.features import FEATURE_COL, FeatureFrame
from riskloom.operators.missing import SPARSE_THRESHOLD_PERCENT, is_dense
from riskloom.operators.quantiles import exact_medians
from riskloom.operators.reshape import VALUE_COL
from riskloom.operators.sketches import sketch_quantiles

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Moments:
    size: int
    mean: float
    variance: float
    low: float
    high: float

    @staticmethod
    def aggregate(value: Column) -> Column:
        agg_funcs = (F.count, F.avg, F.var_pop, F.min, F.max)
        return F.struct(*(agg_func(value) for agg_func in agg_funcs)).alias("moments")

    @classmethod
    def by_feature(cls, rows: list[Row]) -> dict[str, _Moments]:
        """Return the moments of each feature that has at least one non-null value."""
        return {
            row[FEATURE_COL]: cls(*row["moments"]) for row in rows if row["moments"][0]
        }

    def filled_to(self, num_rows: int, median: float) -> _Moments:
        """Return the moments of `num_rows` rows after median imputation, avoiding a pass over the imputed data."""
        present_ratio = self.size / num_rows
        delta = median - self.mean
        variance = (
            present_ratio * self.variance
            + present_ratio * (1 - present_ratio) * delta * delta
        )
        return _Moments(
            num_rows,
            self.mean + (1 - present_ratio) * delta,
            variance,
            self.low,
            self.high,
        )


@dataclass(frozen=True)
class MedianImputer:
    """Replaces nulls with each feature's median. Features that were entirely null during fitting are dropped."""

    medians: dict[str, float]

    @classmethod
    def fit(cls, train: FeatureFrame) -> MedianImputer:
        return cls(
            {
                name: median
                for name, median in exact_medians(train).items()
                if median is not None
            }
        )

    def apply(self, table: FeatureFrame) -> FeatureFrame:
        return table.select(self.medians).map(F.coalesce, self.medians)


@dataclass(frozen=True)
class StandardScaler:
    """Subtracts each feature's mean and divides by its population standard deviation, or by 1 if it is constant.

    Nulls are preserved. Features that were entirely null during fitting are dropped.
    """

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, train: FeatureFrame) -> StandardScaler:
        rows = train.per_feature(_Moments.aggregate(F.col(VALUE_COL))).collect()
        return _build_scaler(_Moments.by_feature(rows))

    def apply(self, table: FeatureFrame) -> FeatureFrame:
        return table.select(self.means).map(
            lambda x, mean, std: (x - mean) / std, self.means, self.deviations
        )


def _build_scaler(moments: Mapping[str, _Moments]) -> StandardScaler:
    """Build a scaler from moments. Constant features are detected by min and max, since the mean may have rounding error."""
    non_constant = {
        name: m for name, m in moments.items() if m.low < m.high and m.variance > 0
    }
    return StandardScaler(
        {
            name: m.mean if name in non_constant else m.low
            for name, m in moments.items()
        },
        {
            name: math.sqrt(m.variance) if name in non_constant else 1.0
            for name, m in moments.items()
        },
    )


@dataclass(frozen=True)
class Preprocessor:
    """Converts a feature table to a model matrix: drops sparse features, imputes nulls, then standardises."""

    imputer: MedianImputer
    scaler: StandardScaler

    @classmethod
    def fit(
        cls,
        table: FeatureFrame,
        train_flag_col: str,
        sparse_percent: float = SPARSE_THRESHOLD_PERCENT,
        median_error: float = 0.0,
    ) -> Preprocessor:
        """Measure sparsity on all rows, and fit medians and scales where the passthrough column `train_flag_col` is 1.

        Medians are exact by default, which takes several extra passes. With a nonzero `median_error` (a rank
        error), they are approximated by a sketch in one pass.
        """
        train_value = F.when(F.col(train_flag_col) == 1, F.col(VALUE_COL))
        aggregates = [
            F.count(train_flag_col).alias("rows"),
            F.sum(train_flag_col).alias("train_rows"),
            F.count(VALUE_COL).alias("present"),
            _Moments.aggregate(train_value),
        ]
        feature_stats = table.per_feature(*aggregates).collect()
        dense_stats = [
            row
            for row in feature_stats
            if is_dense(row["rows"] - row["present"], row["rows"], sparse_percent)
        ]
        moments = _Moments.by_feature(dense_stats)
        if dropped := [name for name in table.names if name not in moments]:
            _log.info(
                "Dropping features that are sparse or have no train value: %s",
                ", ".join(dropped),
            )
        train = table.where(F.col(train_flag_col) == 1).select(moments)
        if median_error:
            sketch_rows = sketch_quantiles(train, [0.5], median_error).collect()
            medians = {train.names[slot]: median for slot, _, (median,) in sketch_rows}
        else:
            medians = exact_medians(
                train, {name: m.size for name, m in moments.items()}
            )
        imputed_moments = {
            name: m.filled_to(dense_stats[0]["train_rows"], medians[name])
            for name, m in moments.items()
        }
        return cls(MedianImputer(medians), _build_scaler(imputed_moments))

    @classmethod
    def from_dict(cls, state: dict) -> Preprocessor:
        return cls(MedianImputer(**state["imputer"]), StandardScaler(**state["scaler"]))

    def select(self, features: Collection[str]) -> Preprocessor:
        """Return a preprocessor restricted to the given features."""
        medians, means, deviations = (
            {name: value for name, value in fitted_values.items() if name in features}
            for fitted_values in (
                self.imputer.medians,
                self.scaler.means,
                self.scaler.deviations,
            )
        )
        return Preprocessor(MedianImputer(medians), StandardScaler(means, deviations))

    def apply(self, table: FeatureFrame) -> FeatureFrame:
        medians = self.imputer.medians
        scaler = self.scaler
        return table.select(medians).map(
            lambda x, median, mean, std: (F.coalesce(x, median) - mean) / std,
            medians,
            scaler.means,
            scaler.deviations,
        )
