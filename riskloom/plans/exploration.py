"""Exploratory data analysis of the applications: distributions, correlations and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.operators.columns import string_columns
from riskloom.operators.correlation import (
    correlation_matrix,
    correlation_without_outliers,
    label_correlation,
)
from riskloom.operators.distributions import (
    density_histogram,
    histogram,
    kernel_density,
)
from riskloom.operators.encoding import MISSING_LEVEL, aggregate_by_level
from riskloom.operators.features import FeatureFrame
from riskloom.operators.missing import drop_sparse_columns
from riskloom.operators.outliers import mask_outliers
from riskloom.operators.ranking import top_k_per_group
from riskloom.operators.reshape import ATTRIBUTE_COL, create_small_dataframe, union_all
from riskloom.operators.summaries import describe, describe_approx, value_frequencies
from riskloom.plans.applications import read_applications
from riskloom.plans.previous import clean_previous_applications
from riskloom.sources.inputs import read_table
from riskloom.sources.outputs import publish
from riskloom.sources.schemas import (
    APPLICANT_ID_COL,
    ID_COLUMNS,
    LABEL_COL,
    MISSING_DATE_SENTINEL,
)
from riskloom.workspace import resolve_output_path

# Columns whose absolute correlation with the default label exceeds this are selected for further analysis.
CORRELATION_THRESHOLD = 0.05

# Corresponds to an employment start date about a century after the application.
IMPLAUSIBLE_EMPLOYMENT_DAYS = 35_600


def _read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train")


def _read_numeric_columns(spark: SparkSession, data_dir: str) -> FeatureFrame:
    """Read numeric train columns, including the ID as a noise baseline and the label for the correlation matrix."""
    return FeatureFrame.of_numeric(
        _read_train(spark, data_dir), exclude=(), carry=[LABEL_COL]
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of repaid and defaulted loans."""
    return value_frequencies(_read_train(spark, data_dir), LABEL_COL)


def default_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of applications and the default rate for each level of the dense string columns."""
    train_df = _read_train(spark, data_dir)
    categorical_df = train_df.select(*string_columns(train_df), LABEL_COL)
    dense_df, total_rows = run_concurrently(
        spark,
        lambda: drop_sparse_columns(categorical_df, protect=[LABEL_COL]),
        train_df.count,
    )
    default_count = F.count_if(F.col(LABEL_COL) == 1).alias("defaults")
    levels_df = aggregate_by_level(
        dense_df.fillna(MISSING_LEVEL),
        string_columns(dense_df),
        [default_count],
        keep=[LABEL_COL],
    )
    return levels_df.withColumns(
        {
            "share": F.try_divide("row_count", F.lit(total_rows)),
            "default_rate": F.try_divide("defaults", "row_count"),
        }
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every raw numeric application column with the label."""
    return label_correlation(_read_numeric_columns(spark, data_dir), LABEL_COL)


def extreme_correlations(
    spark: SparkSession, data_dir: str, columns: int = 10
) -> DataFrame:
    """Return the columns with the `lowest` and `highest` label correlation, breaking ties by name."""
    correlations_df = target_correlation(spark, data_dir).where(F.isnotnull("r"))
    exploded_df = correlations_df.withColumn(
        "side", F.explode(F.lit(["lowest", "highest"]))
    )
    sort_key = F.when(F.col("side") == "lowest", F.col("r")).otherwise(-F.col("r"))
    return top_k_per_group(
        exploded_df, "side", [sort_key, ATTRIBUTE_COL], columns
    ).select("side", "position", ATTRIBUTE_COL, "r")


def screened_correlation_matrix(
    spark: SparkSession, data_dir: str, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Compute the correlation matrix of the columns whose absolute label correlation exceeds `threshold`."""
    features = _read_numeric_columns(spark, data_dir)
    selected_df = label_correlation(features, LABEL_COL).where(F.abs("r") > threshold)
    return correlation_matrix(
        features.arrange([row[ATTRIBUTE_COL] for row in selected_df.collect()])
    )


def employment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate `days_employed` with the label, with (`raw`) and without (`cleaned`) the missing-date sentinel."""
    variant_exprs = {
        "raw": "days_employed",
        "cleaned": f"nullif(days_employed, {MISSING_DATE_SENTINEL})",
    }
    return label_correlation(
        FeatureFrame.compute(_read_train(spark, data_dir), variant_exprs, [LABEL_COL]),
        LABEL_COL,
        "variant",
    )


def iqr_outlier_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric values of the training applications, with each column's IQR outliers nulled and flagged."""
    return mask_outliers(
        FeatureFrame.of_numeric(
            _read_train(spark, data_dir),
            (APPLICANT_ID_COL, LABEL_COL),
            [APPLICANT_ID_COL],
        )
    )


def correlation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each column's label correlation when its outliers are masked."""
    features = FeatureFrame.of_numeric(
        _read_train(spark, data_dir), (APPLICANT_ID_COL, LABEL_COL), [LABEL_COL]
    )
    return correlation_without_outliers(features, LABEL_COL)


def describe_columns(
    spark: SparkSession, data_dir: str, table: str = "previous_application"
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of a table's numeric non-ID columns."""
    return describe(
        FeatureFrame.of_numeric(
            read_table(spark, data_dir, table, reused=True), ID_COLUMNS
        )
    )


def approx_describe_payments(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles and outlier counts for the numeric non-ID instalment payment columns."""
    payments_df = read_table(spark, data_dir, "installments_payments")
    return describe_approx(FeatureFrame.of_numeric(payments_df, ID_COLUMNS), rank_error)


def day_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of raw `days_employed` and of `days_first_drawing` without the missing-date sentinel."""
    employed_df = read_applications(spark, data_dir).select("days_employed")
    first_drawing_df = clean_previous_applications(
        read_table(spark, data_dir, "previous_application")
    ).select("days_first_drawing")
    days_df = union_all([employed_df, first_drawing_df])
    return histogram(FeatureFrame.of_columns(days_df, days_df.columns))


def tail_histogram(
    spark: SparkSession, data_dir: str, above: int = IMPLAUSIBLE_EMPLOYMENT_DAYS
) -> DataFrame:
    """Compute a histogram of implausibly large `days_employed` values, showing that they are a single sentinel."""
    tail_df = read_applications(spark, data_dir).where(F.col("days_employed") > above)
    return histogram(FeatureFrame.of_columns(tail_df, ["days_employed"])).drop(
        ATTRIBUTE_COL
    )


def age_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a unit-area histogram of `days_birth`, with the bin count derived from the data."""
    return density_histogram(_read_train(spark, data_dir), "days_birth")


def age_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of `days_birth` for the `all`, `repaid` and `default` loan groups."""
    curve_exprs = {
        "all": "days_birth",
        "repaid": f"if({LABEL_COL} = 0, days_birth, NULL)",
        "default": f"if({LABEL_COL} = 1, days_birth, NULL)",
    }
    return kernel_density(
        FeatureFrame.compute(_read_train(spark, data_dir), curve_exprs)
    ).withColumnRenamed(ATTRIBUTE_COL, "curve")


REPORT_SECTIONS = {
    "class_balance": class_balance,
    "target_correlation": target_correlation,
    "extreme_correlations": extreme_correlations,
    "screened_correlation_matrix": screened_correlation_matrix,
    "employment_correlation": employment_correlation,
    "correlation_shift": correlation_shift,
    "age_density_histogram": age_density_histogram,
    "age_kernel_density": age_kernel_density,
    "day_histograms": day_histograms,
    "tail_histogram": tail_histogram,
}


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each report section to its own subdirectory and return the row count written for each."""
    base_path = resolve_output_path(spark, output_dir, "exploration")

    def publish_section(section: str) -> tuple[str, int]:
        section_path = publish(
            REPORT_SECTIONS[section](spark, data_dir), f"{base_path}/{section}"
        )
        return section, spark.read.parquet(section_path).count()

    return create_small_dataframe(
        spark,
        map_concurrently(spark, publish_section, REPORT_SECTIONS),
        "section string, row_count bigint",
    )
