"""Split the labelled applications for validation and evaluate their external scores and raw columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.learning.cross_validation import FOLD
from riskloom.learning.metrics import (
    DECISION_THRESHOLD,
    auc_per_feature,
    confusion_aggregates,
    approx_auc_per_feature,
)
from riskloom.learning.splits import in_holdout, stratified_fold
from riskloom.operators.features import FeatureFrame
from riskloom.operators.reshape import VALUE_COL
from riskloom.plans.matrix import IS_HOLDOUT_COL
from riskloom.plans.presets import ENSEMBLE_FOLDS
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT_ID_COL, EXTERNAL_SCORE_COLUMNS, LABEL_COL


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled applications with a flag for the 20% holdout set shared by all model jobs."""
    train_df = read_table(spark, data_dir, "application_train")
    return train_df.select(
        APPLICANT_ID_COL, LABEL_COL, in_holdout(APPLICANT_ID_COL).alias(IS_HOLDOUT_COL)
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = ENSEMBLE_FOLDS
) -> DataFrame:
    """Assign each labelled application a `fold`, stratified by label and allocated in applicant ID order."""
    train_df = read_table(spark, data_dir, "application_train")
    return train_df.select(
        APPLICANT_ID_COL,
        LABEL_COL,
        stratified_fold(train_df, APPLICANT_ID_COL, LABEL_COL, folds).alias(FOLD),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each external score as a predictor of default. Lower scores mean higher risk."""
    risk_exprs = {name: f"-{name}" for name in EXTERNAL_SCORE_COLUMNS}
    train_df = read_table(spark, data_dir, "application_train")
    return auc_per_feature(
        FeatureFrame.compute(train_df, risk_exprs, [LABEL_COL]), LABEL_COL, "score"
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy of each external score, treated as a repayment probability."""
    scores = FeatureFrame.of_columns(
        read_table(spark, data_dir, "application_train"),
        EXTERNAL_SCORE_COLUMNS,
        [LABEL_COL],
    )
    predicts_default = (F.col(VALUE_COL) < DECISION_THRESHOLD).cast("int")
    return scores.per_feature(
        *confusion_aggregates(predicts_default, LABEL_COL), name="score"
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, error: float = 0.002
) -> DataFrame:
    """Estimate the univariate ROC AUC of each raw numeric application column to within `error`."""
    train_df = read_table(spark, data_dir, "application_train")
    return approx_auc_per_feature(
        FeatureFrame.of_numeric(train_df, (APPLICANT_ID_COL, LABEL_COL), [LABEL_COL]),
        LABEL_COL,
        error,
    )
