"""Features from instalment payments on previous loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import positive_part
from riskloom.operators.features import FeatureFrame
from riskloom.operators.rollup import roll_up
from riskloom.plans.ratios import PAID_TO_DUE_RATIO
from riskloom.plans.variants import Variant
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT_ID_COL, PREVIOUS_LOAN_ID_COL

BEHAVIOUR_COLUMNS = (PAID_TO_DUE_RATIO.name, "payment_diff", "dpd", "dbd")


def with_payment_behaviour(payments_df: DataFrame) -> DataFrame:
    """Add the paid-to-due ratio, payment shortfall, days past due (`dpd`) and days before due (`dbd`).

    A payment with a missing date counts as neither late nor early.
    """
    delay_days = F.col("days_entry_payment") - F.col("days_instalment")
    return payments_df.withColumns(
        {
            PAID_TO_DUE_RATIO.name: PAID_TO_DUE_RATIO.column(),
            "payment_diff": F.col("amt_instalment") - F.col("amt_payment"),
            "dpd": positive_part(delay_days),
            "dbd": positive_part(-delay_days),
        }
    )


def payment_block(spark: SparkSession, data_dir: str, variant: Variant) -> FeatureFrame:
    """Aggregate instalment payments to one row per applicant."""
    payments_df = read_table(spark, data_dir, "installments_payments", reused=True)
    if variant == Variant.STANDARD:
        payments_df = with_payment_behaviour(payments_df)
    return roll_up(
        payments_df, APPLICANT_ID_COL, PREVIOUS_LOAN_ID_COL, "install", variant.style
    )


def payment_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid-to-due ratio, shortfall and days late or early for each payment."""
    payments_df = with_payment_behaviour(
        read_table(spark, data_dir, "installments_payments")
    )
    return payments_df.select(
        PREVIOUS_LOAN_ID_COL, APPLICANT_ID_COL, "instalment_no", *BEHAVIOUR_COLUMNS
    )
