"""Incrementally update credit card features by upserting monthly snapshots into a stored rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.links import look_up
from riskloom.operators.mergeable import MergeableRollup
from riskloom.sources.delivery_table import DeliveryTable, fingerprint
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT_ID_COL, PREVIOUS_LOAN_ID_COL
from riskloom.workspace import resolve_output_path

LATEST_MONTH = -1
_OLDER_MONTHS_BATCH = "older-months"

CARD_ROLLUP = MergeableRollup(
    key=APPLICANT_ID_COL,
    child=PREVIOUS_LOAN_ID_COL,
    count_name="snapshot_count",
    measures=("amt_balance", "amt_drawn", "amt_repaid", "overdue_day_count"),
)


def _mark_as_new(state_df: DataFrame, delivery: str) -> DataFrame:
    return state_df.withColumns(
        {"was_stored": F.lit(False), "changed_by": F.lit(delivery)}
    )


def upsert_card_rollup(
    snapshots_df: DataFrame, delivery: str, table_path: str
) -> DataFrame:
    """Upsert a batch of snapshots into the rollup at `table_path` and return the rollup's statistics.

    Only applicants in the batch are rewritten, and earlier snapshots are never read. A batch that was already
    merged is skipped. `delivery` is the batch ID; if empty, it is derived from a content hash. The `change`
    column shows whether this batch `inserted` or `updated` an applicant's current row, or left it `unchanged`.
    """
    content_hash = fingerprint(snapshots_df)
    delivery = delivery or f"rows-{content_hash}"
    incoming_state_df = CARD_ROLLUP.state_of(snapshots_df)
    table = DeliveryTable(
        snapshots_df.sparkSession,
        table_path,
        _mark_as_new(incoming_state_df, delivery).schema,
        key=APPLICANT_ID_COL,
    )
    merged_df = CARD_ROLLUP.merge(
        look_up(incoming_state_df, table.read(), APPLICANT_ID_COL), incoming_state_df
    )
    table.add(
        merged_df.withColumn("changed_by", F.lit(delivery)), delivery, content_hash
    )
    change_type = F.when(F.col("changed_by") != delivery, "unchanged").when(
        F.col("was_stored"), "updated"
    )
    rollup_df = table.read().withColumn("change", change_type.otherwise("inserted"))
    return rollup_df.selectExpr(APPLICANT_ID_COL, "change", *CARD_ROLLUP.statistics())


def incremental_card_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str = "",
) -> DataFrame:
    """Upsert the latest month of card snapshots into the stored rollup, backfilling older months on the first run.

    The batch is identified by `delivery`, or by a content hash if that is empty. Reruns are idempotent, but reusing
    a batch ID with different rows fails the job. Set `delivery` if two months could contain identical rows.
    """
    table_path = f"{resolve_output_path(spark, output_dir, 'card-rollup')}/card_rollup"
    snapshots_df = read_table(spark, data_dir, "credit_card_balance")
    is_latest_month = F.col("months_balance").eqNullSafe(LATEST_MONTH)
    backfill_df = _mark_as_new(
        CARD_ROLLUP.state_of(snapshots_df.where(~is_latest_month)), _OLDER_MONTHS_BATCH
    )
    table = DeliveryTable(spark, table_path, backfill_df.schema, key=APPLICANT_ID_COL)
    if table.is_empty():
        table.add(backfill_df, _OLDER_MONTHS_BATCH)
    return upsert_card_rollup(snapshots_df.where(is_latest_month), delivery, table_path)
