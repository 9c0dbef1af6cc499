"""Features from loans at other lenders, as reported to the credit bureau."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.recoding import recode
from riskloom.operators.features import FeatureFrame
from riskloom.operators.rollup import (
    Segment,
    aggregate_by,
    aggregate_segments,
    build_numeric_aggregates,
    roll_up,
)
from riskloom.plans.variants import Variant
from riskloom.sources.inputs import read_table, read_tables
from riskloom.sources.schemas import APPLICANT_ID_COL, BUREAU_LOAN_ID_COL
from riskloom.workspace import materialise

# Maps monthly statuses to 30-day overdue buckets. Closed (C) and unknown (X) months count as on time.
OVERDUE_BUCKETS = {"C": 0, "X": 0, "0": 0, "1": 1, "2": 2, "3": 3, "4": 4, "5": 5}

STATUS_MEASURES = ("mean", "sum", "count")
STATUS_COLUMNS = tuple(f"bureau_balance_{measure}" for measure in STATUS_MEASURES)

# Exposure and arrears columns that are aggregated separately for active and closed loans.
_EXPOSURE_STATISTICS = dict.fromkeys(
    (
        "amt_credit_max_overdue",
        "cnt_credit_prolong",
        "amt_credit_sum",
        "amt_credit_sum_debt",
        "amt_credit_sum_limit",
        "amt_credit_sum_overdue",
        "amt_annuity",
    ),
    ("mean", "max", "sum"),
)
ACTIVE_LOANS = Segment("active", "credit_active", "Active", _EXPOSURE_STATISTICS)
CLOSED_LOANS = Segment("closed", "credit_active", "Closed", _EXPOSURE_STATISTICS)


def aggregate_status_by_loan(balance_df: DataFrame) -> DataFrame:
    """Compute the mean, sum and count of each loan's monthly overdue buckets from a batch or streaming DataFrame.

    A status that is not in `OVERDUE_BUCKETS` fails the job.
    """
    buckets_df = balance_df.select(
        BUREAU_LOAN_ID_COL, recode("status", OVERDUE_BUCKETS).alias("band")
    )
    return buckets_df.groupBy(BUREAU_LOAN_ID_COL).agg(
        (F.sum("band") / F.count("band")).alias("bureau_balance_mean"),
        F.sum("band").alias("bureau_balance_sum"),
        F.count("band").alias("bureau_balance_count"),
    )


def join_loan_status(loans_df: DataFrame, balance_df: DataFrame) -> DataFrame:
    """Left join bureau loans to their status aggregates, which are null for loans without monthly reports."""
    return loans_df.join(
        aggregate_status_by_loan(balance_df), BUREAU_LOAN_ID_COL, "left"
    )


def read_loans_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_loan_status(
        *read_tables(spark, data_dir, ["bureau", "bureau_balance"]).values()
    )


def bureau_block(spark: SparkSession, data_dir: str, variant: Variant) -> FeatureFrame:
    """Aggregate monthly statuses by loan, then aggregate loans to one row per applicant."""
    return roll_up_loans(read_loans_with_status(spark, data_dir), variant)


def roll_up_loans(loans_df: DataFrame, variant: Variant) -> FeatureFrame:
    """Aggregate loans to one row per applicant. `loans_df` must include the status aggregates."""
    if variant == Variant.STANDARD:
        segments = (ACTIVE_LOANS, CLOSED_LOANS)
    else:
        loans_df = loans_df.withColumn("status", F.col("bureau_balance_sum")).drop(
            *STATUS_COLUMNS
        )
        segments = ()
    # The rollup scans the loans three times, so materialise them to read and join the monthly reports only once.
    loans_df = materialise(loans_df, "bureau-loans")
    return roll_up(
        loans_df,
        APPLICANT_ID_COL,
        BUREAU_LOAN_ID_COL,
        "bureau",
        variant.style,
        segments,
    )


def bureau_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, sum and count of the monthly overdue buckets for each bureau loan."""
    return read_loans_with_status(spark, data_dir).select(
        BUREAU_LOAN_ID_COL, APPLICANT_ID_COL, *STATUS_COLUMNS
    )


def bureau_status_by_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-loan status measures by applicant, weighting loans equally regardless of duration."""
    column_mapping = {
        column: f"status_{measure}"
        for column, measure in zip(STATUS_COLUMNS, STATUS_MEASURES)
    }
    loans_df = read_loans_with_status(spark, data_dir).withColumnsRenamed(
        column_mapping
    )
    count_exprs = {"loan_count": "count(1)", "reported_loans": "count(status_count)"}
    statistics = dict.fromkeys(
        column_mapping.values(), Variant.STANDARD.style.numeric_statistics
    )
    return aggregate_by(
        loans_df, APPLICANT_ID_COL, count_exprs | build_numeric_aggregates(statistics)
    )


def bureau_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's exposure and arrears for active and closed loans; empty segments are null."""
    loans_df = read_table(spark, data_dir, "bureau")
    return aggregate_segments(loans_df, APPLICANT_ID_COL, (ACTIVE_LOANS, CLOSED_LOANS))
