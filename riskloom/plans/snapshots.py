"""Features from the monthly balance snapshots of previous point-of-sale (POS) loans, cash loans and credit cards."""

from __future__ import annotations

from pyspark.sql import SparkSession

from riskloom.operators.features import FeatureFrame
from riskloom.operators.rollup import roll_up
from riskloom.plans.variants import Variant
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT_ID_COL, PREVIOUS_LOAN_ID_COL


def pos_cash_block(
    spark: SparkSession, data_dir: str, variant: Variant
) -> FeatureFrame:
    """Aggregate POS and cash loan snapshots to one row per applicant."""
    snapshots_df = read_table(spark, data_dir, "pos_cash_balance", reused=True)
    return roll_up(
        snapshots_df, APPLICANT_ID_COL, PREVIOUS_LOAN_ID_COL, "pos", variant.style
    )


def card_block(spark: SparkSession, data_dir: str, variant: Variant) -> FeatureFrame:
    """Aggregate credit card snapshots to one row per applicant."""
    snapshots_df = read_table(spark, data_dir, "credit_card_balance", reused=True)
    return roll_up(
        snapshots_df, APPLICANT_ID_COL, PREVIOUS_LOAN_ID_COL, "credit", variant.style
    )
