"""Preprocess the feature table into the model matrix, and report feature statistics."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.learning.preparation import MedianImputer, Preprocessor, StandardScaler
from riskloom.learning.splits import in_holdout
from riskloom.learning.vectors import checkpoint_deterministically
from riskloom.operators.correlation import label_correlation
from riskloom.operators.features import FEATURE_COL, FEATURES_COL, FeatureFrame
from riskloom.operators.missing import with_missing_percentages
from riskloom.operators.reshape import (
    ATTRIBUTE_COL,
    SLOT_COL,
    VALUE_COL,
    lookup_slot_name,
)
from riskloom.operators.sketches import sketch_quantiles
from riskloom.plans.applications import NON_FEATURE_COLUMNS, read_applications
from riskloom.plans.exploration import CORRELATION_THRESHOLD
from riskloom.plans.feature_table import build_feature_table
from riskloom.plans.variants import Variant
from riskloom.sources.outputs import publish_features
from riskloom.sources.schemas import (
    APPLICANT_ID_COL,
    APPLICATION_KEY,
    IS_TRAIN_COL,
    LABEL_COL,
)
from riskloom.workspace import resolve_output_path

IS_HOLDOUT_COL = "is_holdout"

# A standardised value takes about 20 characters, so matrices with more values than this are written as gzipped CSV.
MAX_UNCOMPRESSED_VALUES_SETTING = "spark.riskloom.csv.maxPlainValues"
_DEFAULT_MAX_UNCOMPRESSED_VALUES = "20000000"


def filter_train_rows(features: FeatureFrame) -> FeatureFrame:
    return features.where(F.col(IS_TRAIN_COL) == 1)


def test_rows(features: FeatureFrame) -> FeatureFrame:
    return features.where(F.col(IS_TRAIN_COL) == 0)


@dataclass(frozen=True)
class ModelData:
    """A feature table, the preprocessor fitted on it, and the resulting model matrix.

    The matrix has an `is_holdout` column that flags the 20% of training rows reserved for validation.
    """

    table: FeatureFrame
    preparation: Preprocessor
    matrix: FeatureFrame

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        data_dir: str,
        variant: Variant = Variant.STANDARD,
        median_error: float = 0.0,
    ) -> ModelData:
        return cls.prepare(
            build_feature_table(spark, data_dir, variant).checkpoint(), median_error
        )

    @classmethod
    def prepare(cls, features: FeatureFrame, median_error: float = 0.0) -> ModelData:
        """Fit and apply the preprocessor. `features` is scanned repeatedly, so checkpoint or store it first."""
        preprocessor = Preprocessor.fit(
            features, IS_TRAIN_COL, median_error=median_error
        )
        is_holdout = (F.col(IS_TRAIN_COL) == 1) & in_holdout(APPLICANT_ID_COL)
        return cls(
            features,
            preprocessor,
            preprocessor.apply(features).carrying(**{IS_HOLDOUT_COL: is_holdout}),
        )

    def for_learning(self, sampled: bool = True) -> ModelData:
        """Return a copy with the matrix checkpointed, since training scans it repeatedly.

        The shuffle that makes row order deterministic is only needed if the rows will be `sampled`.
        """
        return replace(
            self,
            matrix=(
                checkpoint_deterministically(self.matrix, APPLICATION_KEY)
                if sampled
                else self.matrix.checkpoint()
            ),
        )

    def select(self, feature_names: Collection[str]) -> ModelData:
        """Return a copy with the matrix and preprocessor restricted to the given features."""
        return ModelData(
            self.table,
            self.preparation.select(feature_names),
            self.matrix.select(feature_names),
        )

    @property
    def train(self) -> FeatureFrame:
        return filter_train_rows(self.matrix)

    @property
    def test(self) -> FeatureFrame:
        return test_rows(self.matrix)

    @property
    def fitting(self) -> FeatureFrame:
        return self.train.where(~F.col(IS_HOLDOUT_COL))

    @property
    def holdout(self) -> FeatureFrame:
        return self.train.where(F.col(IS_HOLDOUT_COL))

    def publish_matrices(self, base_path: str) -> None:
        """Write `train_matrix` and `test_matrix` as CSV with headers, with the same features in the same order."""
        spark = self.matrix.frame.sparkSession
        value_count = self.matrix.frame.count() * len(self.matrix.names)
        should_compress = value_count > int(
            spark.conf.get(
                MAX_UNCOMPRESSED_VALUES_SETTING, _DEFAULT_MAX_UNCOMPRESSED_VALUES
            )
        )
        write_csv = partial(
            publish_features,
            file_format="csv",
            compression="gzip" if should_compress else None,
        )
        run_concurrently(
            spark,
            lambda: write_csv(
                self.train.carry_only(APPLICANT_ID_COL, LABEL_COL),
                f"{base_path}/train_matrix",
            ),
            lambda: write_csv(
                self.test.carry_only(APPLICANT_ID_COL), f"{base_path}/test_matrix"
            ),
        )


def model_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    median_error: float = 0.0,
) -> DataFrame:
    """Drop sparse features, impute nulls with training medians, standardise, and publish both matrices.

    Returns one row per application and retained feature. A non-zero `median_error` (rank error) uses
    approximate medians, which need fewer passes over the data.
    """
    model_data = ModelData.build(spark, data_dir, median_error=median_error)
    model_data.publish_matrices(resolve_output_path(spark, output_dir, "matrix"))
    return model_data.matrix.long(APPLICATION_KEY)


def exploratory_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense exploratory features, imputed and standardised as input for the candidate models."""
    return ModelData.build(spark, data_dir, Variant.EXPLORATORY).matrix.long(
        APPLICATION_KEY
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's label and preprocessed `features` vector, ordered by feature name.

    The ordered names are stored in the column metadata: `result.schema["features"].metadata["names"]`.
    """
    matrix = ModelData.build(spark, data_dir).matrix
    sorted_matrix = matrix.arrange(sorted(matrix.names))
    return sorted_matrix.frame.select(
        *APPLICATION_KEY,
        LABEL_COL,
        F.lit(len(sorted_matrix.names)).alias("feature_count"),
        F.col(FEATURES_COL).alias(
            FEATURES_COL, metadata={"names": list(sorted_matrix.names)}
        ),
    )


def sparse_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's missing value count and whether it is dense enough to be used by the model."""
    row_count = F.count(IS_TRAIN_COL)
    counts_df = build_feature_table(spark, data_dir).per_feature(
        row_count.alias("row_count"), (row_count - F.count(VALUE_COL)).alias("total")
    )
    return with_missing_percentages(counts_df).drop("row_count")


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each engineered feature's label correlation, flagging it as `selected` if |r| exceeds the threshold."""
    correlations_df = label_correlation(
        filter_train_rows(build_feature_table(spark, data_dir)), LABEL_COL, FEATURE_COL
    )
    return correlations_df.withColumn(
        "selected", F.coalesce(F.abs("r") > CORRELATION_THRESHOLD, F.lit(False))
    )


def approx_feature_medians(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each feature's training median with a quantile sketch, in the same pass that computes the features."""
    train_features = filter_train_rows(build_feature_table(spark, data_dir))
    quantiles_df = sketch_quantiles(train_features, [0.5], rank_error)
    return quantiles_df.select(
        lookup_slot_name(train_features.names, FEATURE_COL),
        "value_count",
        F.col("quantiles")[0].alias("median"),
    )


def _read_numeric_application_features(
    spark: SparkSession, data_dir: str
) -> FeatureFrame:
    return FeatureFrame.of_numeric(
        read_applications(spark, data_dir), NON_FEATURE_COLUMNS, APPLICATION_KEY
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the raw numeric application columns with training medians, flagging them as `was_missing`."""
    numeric_features = _read_numeric_application_features(spark, data_dir)
    imputer = MedianImputer.fit(filter_train_rows(numeric_features))
    imputed_features = imputer.apply(
        numeric_features.select(imputer.medians).carrying(raw=F.col(FEATURES_COL))
    )
    was_missing = F.isnull(F.col("raw")[F.col(SLOT_COL)]).alias("was_missing")
    return imputed_features.cells().select(
        *APPLICATION_KEY,
        lookup_slot_name(imputed_features.names),
        VALUE_COL,
        was_missing,
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the raw numeric columns of all applications using the training mean and standard deviation."""
    numeric_features = _read_numeric_application_features(spark, data_dir)
    return (
        StandardScaler.fit(filter_train_rows(numeric_features))
        .apply(numeric_features)
        .long(APPLICATION_KEY, ATTRIBUTE_COL)
    )
