"""Features from the applicant's previous applications to this lender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import columns_containing, numeric_columns
from riskloom.operators.features import FeatureFrame
from riskloom.operators.missing import marker_to_null
from riskloom.operators.rollup import Segment, aggregate_segments, roll_up
from riskloom.plans.ratios import REQUESTED_TO_OFFERED_RATIO
from riskloom.plans.variants import Variant
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import (
    APPLICANT_ID_COL,
    MISSING_DATE_SENTINEL,
    PREVIOUS_LOAN_ID_COL,
)

_RANGE_STATISTICS = ("min", "max", "mean")

# Loan terms that are aggregated separately for approved and refused applications.
_LOAN_TERM_STATISTICS = {
    "amt_annuity": _RANGE_STATISTICS,
    "amt_application": _RANGE_STATISTICS,
    "amt_credit": _RANGE_STATISTICS,
    "app_credit_perc": (*_RANGE_STATISTICS, "var"),
    "amt_down_payment": _RANGE_STATISTICS,
    "amt_goods_price": _RANGE_STATISTICS,
    "hour_appr_process_start": _RANGE_STATISTICS,
    "rate_down_payment": _RANGE_STATISTICS,
    "days_decision": _RANGE_STATISTICS,
    "cnt_payment": ("mean", "sum"),
}
APPROVED = Segment(
    "approved", "name_contract_status", "Approved", _LOAN_TERM_STATISTICS
)
REFUSED = Segment("refused", "name_contract_status", "Refused", _LOAN_TERM_STATISTICS)


def get_day_offset_columns(previous_df: DataFrame) -> list[str]:
    """Return the names of the previous application columns that hold day offsets."""
    numeric_cols = numeric_columns(previous_df)
    return [
        name for name in columns_containing(previous_df, "days") if name in numeric_cols
    ]


def clean_previous_applications(previous_df: DataFrame) -> DataFrame:
    """Replace the missing-date sentinel with null in day offset columns only; in amount columns it is a valid value."""
    return marker_to_null(
        previous_df, get_day_offset_columns(previous_df), MISSING_DATE_SENTINEL
    )


def _with_requested_ratio(previous_df: DataFrame) -> DataFrame:
    return previous_df.withColumn(
        REQUESTED_TO_OFFERED_RATIO.name, REQUESTED_TO_OFFERED_RATIO.column()
    )


def previous_block(
    spark: SparkSession, data_dir: str, variant: Variant
) -> FeatureFrame:
    """Aggregate previous applications to one row per applicant."""
    previous_df = clean_previous_applications(
        read_table(spark, data_dir, "previous_application", reused=True)
    )
    segments = ()
    if variant == Variant.STANDARD:
        previous_df = _with_requested_ratio(previous_df)
        segments = (APPROVED, REFUSED)
    return roll_up(
        previous_df,
        APPLICANT_ID_COL,
        PREVIOUS_LOAN_ID_COL,
        "prev_app",
        variant.style,
        segments,
    )


def previous_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's loan terms for approved and refused applications; empty segments are null."""
    previous_df = _with_requested_ratio(
        clean_previous_applications(read_table(spark, data_dir, "previous_application"))
    )
    return aggregate_segments(previous_df, APPLICANT_ID_COL, (APPROVED, REFUSED))
