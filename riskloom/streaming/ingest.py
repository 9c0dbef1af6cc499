"""Streaming ingestion of bureau loans from raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently
from riskloom.operators.reshape import union_with_tag
from riskloom.plans.ingest import RAW_LINES_TABLE, parse_bureau_lines
from riskloom.sources.csv_lines import (
    FILE_NAME_COL,
    LINE_NO_COL,
    is_data_line,
    get_rejected_lines,
    get_valid_rows,
)
from riskloom.sources.delivery_table import DeliveryTable
from riskloom.sources.inputs import stream_table
from riskloom.streaming.runner import Pace, run_stream
from riskloom.workspace import resolve_output_path


def _route_lines(lines_df: DataFrame, parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Route each line to exactly one of the `loans`, `rejected` and `skipped` tables."""
    skipped_df = lines_df.where(~is_data_line()).select(FILE_NAME_COL, LINE_NO_COL)
    return {
        "loans": get_valid_rows(parsed_df),
        "rejected": get_rejected_lines(parsed_df),
        "skipped": skipped_df,
    }


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append valid rows to the typed `loans` table and quarantine invalid lines in `rejected`.

    Returns a per-file summary of the stored tables: counts of loaded, rejected and skipped (header or
    empty) lines, and the `credit_total` of the loaded loans.
    """
    output_path = f"{resolve_output_path(spark, output_dir, 'streams')}/bureau_ingest"
    lines_df = stream_table(spark, data_dir, RAW_LINES_TABLE, pace.files_per_batch)
    tables = {
        name: DeliveryTable(spark, f"{output_path}/{name}", df.schema)
        for name, df in _route_lines(lines_df, parse_bureau_lines(lines_df)).items()
    }

    def write_batch(batch_df: DataFrame, delivery_id: str) -> None:
        parsed_df = parse_bureau_lines(batch_df).persist()
        try:
            routed_dfs = _route_lines(batch_df, parsed_df)
            map_concurrently(
                spark,
                lambda name: tables[name].add(routed_dfs[name], delivery_id),
                tables,
            )
        finally:
            parsed_df.unpersist()

    run_stream(lines_df, output_path, write_batch, pace)
    combined_df = union_with_tag(
        {name: table.read() for name, table in tables.items()}, "stored_in"
    )
    return combined_df.groupBy(FILE_NAME_COL).agg(
        F.count_if(F.col("stored_in") == "loans").alias("loaded_rows"),
        F.count_if(F.col("stored_in") == "rejected").alias("rejected_lines"),
        F.count_if(F.col("stored_in") == "skipped").alias("skipped_lines"),
        F.coalesce(F.sum("amt_credit_sum"), F.lit(0.0)).alias("credit_total"),
    )
