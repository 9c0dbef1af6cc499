"""Ingest bureau loans from CSV files, and export the lending tables as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.operators.reshape import union_with_tag
from riskloom.operators.summaries import control_totals
from riskloom.sources import csv_lines
from riskloom.sources.csv_files import read_exported_csv
from riskloom.sources.inputs import read_table
from riskloom.sources.outputs import publish
from riskloom.sources.schemas import (
    APPLICANT_ID_COL,
    BUREAU_LOAN_ID_COL,
    TABLE_SCHEMAS,
    LENDING_TABLES,
)
from riskloom.workspace import materialise, resolve_output_path

RAW_LINES_TABLE = "bureau_csv_lines"
SAMPLE_ROWS = 500


def parse_bureau_lines(lines_df: DataFrame) -> DataFrame:
    """Parse raw CSV lines with the bureau schema, requiring a loan ID and an applicant ID on each."""
    return csv_lines.parse_lines(
        lines_df,
        TABLE_SCHEMAS["bureau"],
        required=(BUREAU_LOAN_ID_COL, APPLICANT_ID_COL),
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw bureau loan CSV lines and return the parsed fields or the error for each data line.

    Valid rows are published to the typed table `loans`, and invalid lines to `rejected`.
    """
    base_path = resolve_output_path(spark, output_dir, "ingest")
    parsed_df = materialise(
        parse_bureau_lines(read_table(spark, data_dir, RAW_LINES_TABLE)), "parsed-lines"
    )
    run_concurrently(
        spark,
        lambda: publish(csv_lines.get_valid_rows(parsed_df), f"{base_path}/loans"),
        lambda: publish(
            csv_lines.get_rejected_lines(parsed_df), f"{base_path}/rejected"
        ),
    )
    return parsed_df.drop(csv_lines.LINE_TEXT_COL)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types separately for each source file, to detect schema drift between files."""
    return csv_lines.infer_file_types(read_table(spark, data_dir, RAW_LINES_TABLE))


def csv_first_rows(
    spark: SparkSession, data_dir: str, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first `rows` data lines of each source file, as sample input for a quick trial run."""
    return csv_lines.get_first_data_lines(
        read_table(spark, data_dir, RAW_LINES_TABLE), rows
    )


def source_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the eight lending tables as CSV with headers, read them back, and return their control totals."""
    base_path = resolve_output_path(spark, output_dir, "export")

    def round_trip_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        return control_totals(
            read_exported_csv(
                spark, publish(df, f"{base_path}/{table_name}", "csv"), df.schema
            )
        )

    return union_with_tag(
        dict(
            zip(
                LENDING_TABLES,
                map_concurrently(spark, round_trip_table, LENDING_TABLES),
            )
        ),
        "table_name",
    )
