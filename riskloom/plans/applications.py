"""Features derived from the loan application form."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.arithmetic import multiply_columns, row_mean, row_std
from riskloom.operators.columns import string_columns
from riskloom.operators.encoding import FeatureLayout, encode_by_first_appearance
from riskloom.operators.features import FeatureFrame
from riskloom.operators.missing import marker_to_null
from riskloom.operators.quantiles import exact_medians
from riskloom.operators.reshape import VALUE_COL, union_with_tag
from riskloom.operators.stacking import validate_row_counts
from riskloom.plans.ratios import APPLICATION_RATIOS
from riskloom.plans.variants import Variant
from riskloom.sources.inputs import read_tables
from riskloom.sources.schemas import (
    APPLICANT_ID_COL,
    APPLICATION_KEY,
    EXTERNAL_SCORE_COLUMNS,
    IS_TRAIN_COL,
    LABEL_COL,
    MISSING_DATE_SENTINEL,
)

FAMILY_SIZE_COL = "cnt_fam_members"
NON_FEATURE_COLUMNS = (*APPLICATION_KEY, LABEL_COL)

# Source table for each value of `is_train`.
APPLICATION_TABLES = {1: "application_train", 0: "application_test"}


def read_splits(
    spark: SparkSession, data_dir: str, reused: bool = False
) -> dict[int, DataFrame]:
    """Read the application tables, keyed by `is_train`: 1 for the labelled split and 0 for the unlabelled one."""
    tables = read_tables(spark, data_dir, list(APPLICATION_TABLES.values()), reused)
    return {is_train: tables[name] for is_train, name in APPLICATION_TABLES.items()}


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the train and test applications, tagged with `is_train`. Test rows have a null label."""
    return union_with_tag(read_splits(spark, data_dir), IS_TRAIN_COL)


def median_family_size(applications: DataFrame) -> float | None:
    return exact_medians(FeatureFrame.of_columns(applications, [FAMILY_SIZE_COL]))[
        FAMILY_SIZE_COL
    ]


def mean_score_dispersion(applications: DataFrame) -> float | None:
    """Return the mean row-wise standard deviation of the external scores, over applications with at least two."""
    return applications.agg(F.avg(row_std(EXTERNAL_SCORE_COLUMNS))).first()[0]


def clean_applications(
    applications: DataFrame, default_family_size: float | None
) -> DataFrame:
    """Replace the missing-date sentinel in `days_employed` with null and impute missing family sizes."""
    cleaned_df = marker_to_null(applications, ["days_employed"], MISSING_DATE_SENTINEL)
    return cleaned_df.withColumn(
        FAMILY_SIZE_COL, F.coalesce(FAMILY_SIZE_COL, F.lit(default_family_size))
    )


def _build_score_interactions() -> dict[str, Column]:
    """Build the pairwise and three-way products of the external scores, named by the scores' numeric suffixes."""
    groups = [*combinations(EXTERNAL_SCORE_COLUMNS, 2), EXTERNAL_SCORE_COLUMNS]
    return {
        "sources_prod" + "".join(name[-1] for name in group): multiply_columns(group)
        for group in groups
    }


@dataclass(frozen=True)
class ApplicationFeatureDeriver:
    """Cleans applications and adds a variant's derived columns, using previously fitted imputation values."""

    variant: Variant
    family_size: float | None
    score_spread: float | None

    @classmethod
    def fit(
        cls, applications: DataFrame, variant: Variant
    ) -> ApplicationFeatureDeriver:
        mean_score_std = (
            mean_score_dispersion(applications)
            if variant == Variant.EXPLORATORY
            else None
        )
        return cls(variant, median_family_size(applications), mean_score_std)

    @cached_property
    def _derived_columns(self) -> dict[str, Column]:
        ratios = {ratio.name: ratio.column() for ratio in APPLICATION_RATIOS}
        if self.variant == Variant.STANDARD:
            return (
                ratios
                | _build_score_interactions()
                | {"scores_std": row_std(EXTERNAL_SCORE_COLUMNS)}
            )
        score_features = {
            "sources_prod": multiply_columns(EXTERNAL_SCORE_COLUMNS),
            "ext_sources_mean": row_mean(EXTERNAL_SCORE_COLUMNS),
            "scores_std": F.coalesce(
                row_std(EXTERNAL_SCORE_COLUMNS), F.lit(self.score_spread)
            ),
        }
        return {
            f"new_{name}": column for name, column in (ratios | score_features).items()
        }

    def apply(self, applications: DataFrame) -> DataFrame:
        return clean_applications(applications, self.family_size).withColumns(
            self._derived_columns
        )


@dataclass(frozen=True)
class ApplicationPreprocessor:
    """Fitted preprocessing for applications. Applying it is only a projection, so it works in batch and streaming."""

    derivation: ApplicationFeatureDeriver
    layout: FeatureLayout

    @classmethod
    def fit(cls, applications: DataFrame, variant: Variant) -> ApplicationPreprocessor:
        deriver = ApplicationFeatureDeriver.fit(applications, variant)
        config = variant.style
        derived_df = deriver.apply(applications)
        return cls(
            deriver,
            FeatureLayout.fit(
                derived_df, NON_FEATURE_COLUMNS, config.nulls, config.sparse_percent
            ),
        )

    @classmethod
    def from_dict(cls, data: dict) -> ApplicationPreprocessor:
        deriver_kwargs = data["derivation"] | {
            "variant": Variant(data["derivation"]["variant"])
        }
        return cls(
            ApplicationFeatureDeriver(**deriver_kwargs),
            FeatureLayout.from_dict(data["layout"]),
        )

    def apply(self, applications: DataFrame) -> FeatureFrame:
        passthrough_cols = [
            name for name in NON_FEATURE_COLUMNS if name in applications.columns
        ]
        return FeatureFrame.compute(
            self.derivation.apply(applications),
            self.layout.definitions(),
            passthrough_cols,
        )


def fit_applications(
    spark: SparkSession, data_dir: str, variant: Variant
) -> tuple[ApplicationPreprocessor, FeatureFrame]:
    """Union train and test, validate the row counts, and fit and apply one preprocessor to the combined data."""
    splits = read_splits(spark, data_dir, reused=True)
    applications = union_with_tag(splits, IS_TRAIN_COL)
    preprocessor, _ = run_concurrently(
        spark,
        lambda: ApplicationPreprocessor.fit(applications, variant),
        lambda: validate_row_counts(applications, IS_TRAIN_COL, splits),
    )
    return preprocessor, preprocessor.apply(applications)


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned and encoded application features, including ratios and external score products.

    Returns one row per application and feature. Sparse columns are dropped, and an infinite value fails the job.
    """
    _, features = fit_applications(spark, data_dir, Variant.STANDARD)
    return features.require_finite().long(APPLICATION_KEY)


def exploratory_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploratory application features, with derived columns named `new_*` and nulls encoded separately."""
    _, features = fit_applications(spark, data_dir, Variant.EXPLORATORY)
    return features.long(APPLICATION_KEY)


def application_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten affordability and life-stage ratios of each application. Division by zero gives null."""
    applications = read_applications(spark, data_dir)
    cleaned_df = clean_applications(applications, median_family_size(applications))
    return cleaned_df.select(
        *APPLICATION_KEY,
        *(ratio.column().alias(ratio.name) for ratio in APPLICATION_RATIOS),
    )


def external_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the products, mean and standard deviation (raw and mean-imputed) of each application's external scores."""
    applications = read_applications(spark, data_dir)
    scores_df = applications.select(
        *APPLICATION_KEY,
        *(column.alias(name) for name, column in _build_score_interactions().items()),
        row_mean(EXTERNAL_SCORE_COLUMNS).alias("sources_mean"),
        row_std(EXTERNAL_SCORE_COLUMNS).alias("scores_std"),
    )
    imputed_std = F.coalesce("scores_std", F.lit(mean_score_dispersion(applications)))
    return scores_df.withColumn("scores_std_filled", imputed_std)


def binary_factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the two-valued string columns in order of first appearance: train before test, then by id."""
    applications = read_applications(spark, data_dir)
    sort_key = F.struct((1 - F.col(IS_TRAIN_COL)).alias("is_test"), APPLICANT_ID_COL)
    return encode_by_first_appearance(
        applications, string_columns(applications), APPLICATION_KEY, sort_key
    )


def encode_with_train_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the string columns of the test applications using only the categories seen in the training data."""
    splits = read_splits(spark, data_dir)
    train_df, test_df = splits[1], splits[0]
    layout = FeatureLayout.fit(train_df.select(*string_columns(train_df)), exclude=())
    encoded = FeatureFrame.compute(test_df, layout.definitions(), [APPLICANT_ID_COL])
    return encoded.long([APPLICANT_ID_COL]).withColumn(
        VALUE_COL, F.col(VALUE_COL).cast("int")
    )
