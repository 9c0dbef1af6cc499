"""Join history features to applications, either one block at a time or as the full feature table.

The feature set depends on the data, so the jobs return long format (one row per application and feature)
to keep a stable schema. Stored tables use wide format (one row per application). If an applicant has no
rows in a history table, all features from that table are null, including sums and counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.operators.features import FeatureFrame
from riskloom.plans.applications import fit_applications, read_applications
from riskloom.plans.bureau import bureau_block
from riskloom.plans.payments import payment_block
from riskloom.plans.previous import previous_block
from riskloom.plans.snapshots import card_block, pos_cash_block
from riskloom.plans.variants import Variant
from riskloom.sources.outputs import publish_features, read_features
from riskloom.sources.schemas import APPLICANT_ID_COL, APPLICATION_KEY
from riskloom.workspace import resolve_output_path

BlockBuilder = Callable[[SparkSession, str, Variant], FeatureFrame]

HISTORY_BLOCKS: tuple[BlockBuilder, ...] = (
    bureau_block,
    previous_block,
    pos_cash_block,
    payment_block,
    card_block,
)


def build_history_blocks(
    spark: SparkSession,
    data_dir: str,
    variant: Variant,
    builders: Sequence[BlockBuilder] = HISTORY_BLOCKS,
) -> list[FeatureFrame]:
    """Build the history rollups concurrently, each with one row per applicant present in its source table."""
    return map_concurrently(
        spark, lambda builder: builder(spark, data_dir, variant), builders
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, variant: Variant = Variant.STANDARD
) -> FeatureFrame:
    """Build one row per application with `is_train`, ID, label and all features. Infinite values fail the job."""
    (_, applications), blocks = run_concurrently(
        spark,
        lambda: fit_applications(spark, data_dir, variant),
        lambda: build_history_blocks(spark, data_dir, variant),
    )
    return applications.widen(blocks, APPLICANT_ID_COL).require_finite()


def _build_history_features(
    spark: SparkSession, data_dir: str, variant: Variant, *builders: BlockBuilder
) -> DataFrame:
    applications, blocks = run_concurrently(
        spark,
        lambda: FeatureFrame.of_columns(
            read_applications(spark, data_dir), [], APPLICATION_KEY
        ),
        lambda: build_history_blocks(spark, data_dir, variant, builders),
    )
    return (
        applications.widen(blocks, APPLICANT_ID_COL)
        .require_finite()
        .long(APPLICATION_KEY)
    )


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bureau loan and monthly status features per application, for all, active and closed loans."""
    return _build_history_features(spark, data_dir, Variant.STANDARD, bureau_block)


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features per application, aggregated over all, approved and refused previous applications."""
    return _build_history_features(spark, data_dir, Variant.STANDARD, previous_block)


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-of-sale and cash loan features per application, aggregated over monthly snapshots."""
    return _build_history_features(spark, data_dir, Variant.STANDARD, pos_cash_block)


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instalment features per application, covering amounts due, late payments and underpayments."""
    return _build_history_features(spark, data_dir, Variant.STANDARD, payment_block)


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit card features per application, aggregated over monthly snapshots."""
    return _build_history_features(spark, data_dir, Variant.STANDARD, card_block)


def exploratory_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean and standard deviation per application of each usable column in all five history tables."""
    return _build_history_features(
        spark, data_dir, Variant.EXPLORATORY, *HISTORY_BLOCKS
    )


def applicant_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and validate the standard feature table, publish it as Parquet, and read it back in long format."""
    output_path = (
        f"{resolve_output_path(spark, output_dir, 'features')}/applicant_features"
    )
    publish_features(build_feature_table(spark, data_dir), output_path)
    return read_features(spark, output_path).long(APPLICATION_KEY)


def exploratory_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the exploratory feature table, export it as CSV with a header, and read it back in long format."""
    output_path = (
        f"{resolve_output_path(spark, output_dir, 'features')}/exploratory_features"
    )
    publish_features(
        build_feature_table(spark, data_dir, Variant.EXPLORATORY), output_path, "csv"
    )
    return read_features(spark, output_path).long(APPLICATION_KEY)
