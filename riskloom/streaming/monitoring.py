"""Data quality monitoring for streaming inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.missing import missing_counts, with_missing_percentages
from riskloom.operators.reshape import ATTRIBUTE_COL
from riskloom.plans.previous import clean_previous_applications
from riskloom.sources.delivery_table import DeliveryTable
from riskloom.sources.inputs import stream_table
from riskloom.streaming.runner import Pace, run_stream
from riskloom.workspace import resolve_output_path


def stream_missing_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain running missing-value counts for previous applications and flag which columns are still `kept`.

    The missing-date sentinel in day columns counts as missing, as it does when features are built.
    """
    output_path = f"{resolve_output_path(spark, output_dir, 'streams')}/missing_profile"
    previous_applications_df = clean_previous_applications(
        stream_table(spark, data_dir, "previous_application", pace.files_per_batch)
    )
    profile_df = with_missing_percentages(
        missing_counts(previous_applications_df)
    ).where(F.col("row_count") > 0)
    table = DeliveryTable(
        spark, f"{output_path}/table", profile_df.schema, key=ATTRIBUTE_COL
    )
    run_stream(profile_df, output_path, table.add, pace, mode="complete")
    return table.read()
