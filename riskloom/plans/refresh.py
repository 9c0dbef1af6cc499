"""Refresh the bureau features from a CSV delivery of new and updated loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.features import FeatureFrame
from riskloom.operators.ranking import top_k_per_group
from riskloom.plans.applications import read_applications
from riskloom.plans.bureau import roll_up_loans, join_loan_status
from riskloom.plans.ingest import RAW_LINES_TABLE, parse_bureau_lines
from riskloom.plans.variants import Variant
from riskloom.sources.csv_lines import (
    FILE_NAME_COL,
    LINE_NO_COL,
    read_lines,
    get_rejected_lines,
    get_valid_rows,
)
from riskloom.sources.inputs import read_table
from riskloom.sources.outputs import (
    find_latest_version,
    publish,
    publish_features,
    read_features,
)
from riskloom.sources.schemas import (
    APPLICANT_ID_COL,
    APPLICATION_KEY,
    BUREAU_LOAN_ID_COL,
)
from riskloom.workspace import materialise, resolve_output_path

_IS_INCOMING_COL = "is_delivered"
_INCOMING_LOANS = "delivered_loans"


def upsert_loans(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming loans by loan ID, keeping the last row for each loan by file name and line number."""
    latest_df = top_k_per_group(
        incoming_df, BUREAU_LOAN_ID_COL, [F.desc(FILE_NAME_COL), F.desc(LINE_NO_COL)], 1
    ).drop(FILE_NAME_COL, LINE_NO_COL, "position")
    unchanged_df = existing_df.join(latest_df, BUREAU_LOAN_ID_COL, "left_anti")
    return unchanged_df.unionByName(
        latest_df.withColumn(_IS_INCOMING_COL, F.lit(True)), allowMissingColumns=True
    )


def bureau_delivery_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str = "",
) -> DataFrame:
    """Upsert incoming bureau loans and recompute the bureau features for every application.

    Reads `delivery`, a CSV file or directory with headers, or the raw lines table if no path is given. Loans are
    upserted into the last published `merged_loans`, or into `bureau` on the first run, so reprocessing a delivery
    is idempotent. Also publishes the `rejected` lines and the `bureau_features`. Returns one row per
    application and feature, with the number of the applicant's loans that came from a delivery.
    """
    output_path = resolve_output_path(spark, output_dir, "refresh")
    lines_df = (
        read_lines(spark, delivery)
        if delivery
        else read_table(spark, data_dir, RAW_LINES_TABLE)
    )
    parsed_df = materialise(parse_bureau_lines(lines_df), "parsed-lines")
    publish(get_rejected_lines(parsed_df), f"{output_path}/rejected")

    if latest_version_dir := find_latest_version(spark, f"{output_path}/merged_loans"):
        existing_df = spark.read.parquet(latest_version_dir)
    else:
        existing_df = read_table(spark, data_dir, "bureau").withColumn(
            _IS_INCOMING_COL, F.lit(False)
        )
    loans_df = spark.read.parquet(
        publish(
            upsert_loans(existing_df, get_valid_rows(parsed_df)),
            f"{output_path}/merged_loans",
        )
    )

    loans_with_status_df = join_loan_status(
        loans_df.drop(_IS_INCOMING_COL), read_table(spark, data_dir, "bureau_balance")
    )
    incoming_counts_df = (
        loans_df.where(_IS_INCOMING_COL)
        .groupBy(APPLICANT_ID_COL)
        .agg(F.count("*").alias(_INCOMING_LOANS))
    )
    applications_df = (
        read_applications(spark, data_dir)
        .select(*APPLICATION_KEY)
        .join(incoming_counts_df, APPLICANT_ID_COL, "left")
    )
    passthrough_cols = [*APPLICATION_KEY, _INCOMING_LOANS]
    spine = FeatureFrame.of_columns(
        applications_df.fillna({_INCOMING_LOANS: 0}), [], passthrough_cols
    )
    features = spine.widen(
        [roll_up_loans(loans_with_status_df, Variant.STANDARD)], APPLICANT_ID_COL
    ).require_finite()
    publish_features(features, f"{output_path}/bureau_features")
    long_df = read_features(spark, f"{output_path}/bureau_features").long(
        passthrough_cols
    )
    return long_df.select(*long_df.drop(_INCOMING_LOANS).columns, _INCOMING_LOANS)
