"""Streaming aggregations over payment and loan status history.

History rows have no event time, and late or duplicate rows are counted like any other, so there is no
watermark. State is one fixed-size row per key, and each micro-batch upserts only the keys it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.links import look_up
from riskloom.operators.rollup import aggregate_by, build_numeric_aggregates
from riskloom.plans.bureau import STATUS_COLUMNS, aggregate_status_by_loan
from riskloom.plans.payments import BEHAVIOUR_COLUMNS, with_payment_behaviour
from riskloom.plans.variants import Variant
from riskloom.sources.delivery_table import DeliveryTable
from riskloom.sources.inputs import read_table, stream_table
from riskloom.sources.schemas import (
    APPLICANT_ID_COL,
    BUREAU_LOAN_ID_COL,
    PREVIOUS_LOAN_ID_COL,
)
from riskloom.streaming.runner import Pace, run_stream
from riskloom.workspace import resolve_output_path


def stream_installment_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each applicant's payment behaviour statistics as payments arrive, and return the stored table."""
    output_path = (
        f"{resolve_output_path(spark, output_dir, 'streams')}/payment_behaviour"
    )
    payments_df = with_payment_behaviour(
        stream_table(spark, data_dir, "installments_payments", pace.files_per_batch)
    )
    agg_exprs = build_numeric_aggregates(
        dict.fromkeys(BEHAVIOUR_COLUMNS, Variant.STANDARD.style.numeric_statistics)
    )
    behaviour_df = aggregate_by(
        payments_df,
        APPLICANT_ID_COL,
        {"payment_count": f"count({PREVIOUS_LOAN_ID_COL})"} | agg_exprs,
    )
    table = DeliveryTable(
        spark, f"{output_path}/table", behaviour_df.schema, key=APPLICANT_ID_COL
    )
    run_stream(behaviour_df, output_path, table.add, pace, mode="update")
    return table.read()


def stream_bureau_status_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each loan's overdue statistics as monthly reports arrive, and return the stored table.

    Loans with no match in `bureau` get a null applicant ID. An unknown status fails the stream.
    """
    output_path = f"{resolve_output_path(spark, output_dir, 'streams')}/loan_status"
    loan_status_df = aggregate_status_by_loan(
        stream_table(spark, data_dir, "bureau_balance", pace.files_per_batch)
    )
    applicant_lookup_df = read_table(spark, data_dir, "bureau", reused=True).select(
        BUREAU_LOAN_ID_COL, APPLICANT_ID_COL
    )
    schema = (
        loan_status_df.join(applicant_lookup_df, BUREAU_LOAN_ID_COL, "left")
        .select(BUREAU_LOAN_ID_COL, APPLICANT_ID_COL, *STATUS_COLUMNS)
        .schema
    )
    table = DeliveryTable(spark, f"{output_path}/table", schema, key=BUREAU_LOAN_ID_COL)

    def upsert_batch(batch_df: DataFrame, delivery_id: str) -> None:
        table.add(
            look_up(batch_df, applicant_lookup_df, BUREAU_LOAN_ID_COL).join(
                batch_df, BUREAU_LOAN_ID_COL, "right"
            ),
            delivery_id,
        )

    run_stream(loan_status_df, output_path, upsert_batch, pace, mode="update")
    return table.read()
