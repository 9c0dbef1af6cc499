"""Data quality checks on the input tables: shapes, missing values, sentinels, join coverage and cardinality."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.arithmetic import INFINITY
from riskloom.operators.columns import numeric_columns, string_columns
from riskloom.operators.encoding import plan_encodings
from riskloom.operators.features import FeatureFrame
from riskloom.operators.links import link_audit
from riskloom.operators.missing import (
    is_dense_expr,
    missing_counts,
    with_missing_percentages,
)
from riskloom.operators.ranking import top_k_per_group
from riskloom.operators.reshape import (
    ATTRIBUTE_COL,
    VALUE_COL,
    create_small_dataframe,
    union_with_tag,
    union_all,
)
from riskloom.operators.stacking import validate_row_counts, find_mismatched_columns
from riskloom.operators.sketches import estimate_distinct
from riskloom.plans.applications import (
    APPLICATION_TABLES,
    clean_applications,
    median_family_size,
    read_applications,
    read_splits,
)
from riskloom.plans.previous import get_day_offset_columns
from riskloom.plans.ratios import (
    APPLICATION_RATIOS,
    REQUESTED_TO_OFFERED_RATIO,
    PAID_TO_DUE_RATIO,
    Ratio,
)
from riskloom.sources.inputs import (
    conform_to_schema,
    read_raw_table,
    read_table,
    read_tables,
)
from riskloom.sources.schemas import (
    APPLICANT_ID_COL,
    APPLICATION_KEY,
    BUREAU_LOAN_ID_COL,
    IS_TRAIN_COL,
    LABEL_COL,
    MISSING_DATE_SENTINEL,
    PREVIOUS_LOAN_ID_COL,
)

PREVIEW_COLUMNS = (
    "contract_kind",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "days_employed",
)

# History tables that join on applicant ID, mapped to (loan ID column, output count column).
_HISTORY_TABLES = {
    "bureau": (BUREAU_LOAN_ID_COL, "bureau_count"),
    "previous_application": (PREVIOUS_LOAN_ID_COL, "previous_count"),
    "pos_cash_balance": (PREVIOUS_LOAN_ID_COL, "pos_count"),
    "installments_payments": (PREVIOUS_LOAN_ID_COL, "installment_count"),
    "credit_card_balance": (PREVIOUS_LOAN_ID_COL, "card_count"),
}


def _audit_tables(
    tables: dict[str, DataFrame],
    audit_fn: Callable[[DataFrame], DataFrame],
    tag_col: str,
) -> DataFrame:
    return union_with_tag({name: audit_fn(df) for name, df in tables.items()}, tag_col)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the total, numeric and string column counts of each input table."""

    def compute_shape(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(len(numeric_columns(df))).alias("numeric_columns"),
            F.lit(len(string_columns(df))).alias("text_columns"),
        )

    return _audit_tables(read_tables(spark, data_dir), compute_shape, "table_name")


def application_preview(
    spark: SparkSession,
    data_dir: str,
    rows: int = 5,
    columns: Sequence[str] = PREVIEW_COLUMNS,
) -> DataFrame:
    """Return a deterministic preview of the train and test applications, using the lowest IDs in each split."""
    split_previews = {
        is_train: df.orderBy(APPLICANT_ID_COL).limit(rows)
        for is_train, df in read_splits(spark, data_dir).items()
    }
    preview_df = union_with_tag(split_previews, IS_TRAIN_COL)
    return preview_df.select(
        *APPLICATION_KEY,
        LABEL_COL,
        *(name for name in columns if name in preview_df.columns),
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count (`total`) and percentage (`fraction`) of missing values in every input column."""
    counts_df = _audit_tables(
        read_tables(spark, data_dir), missing_counts, "table_name"
    )
    return with_missing_percentages(counts_df).drop("row_count", "kept")


def most_missing_columns(
    spark: SparkSession, data_dir: str, columns: int = 5
) -> DataFrame:
    """Return the application and bureau columns with the most missing values, breaking ties by name."""
    sources = {
        "applications": read_applications(spark, data_dir).drop(
            IS_TRAIN_COL, LABEL_COL
        ),
        "bureau": read_table(spark, data_dir, "bureau"),
    }
    profile_df = with_missing_percentages(
        _audit_tables(sources, missing_counts, "source")
    )
    most_missing_df = top_k_per_group(
        profile_df, "source", [F.desc("total"), ATTRIBUTE_COL], columns
    )
    return most_missing_df.select(
        "source", "position", ATTRIBUTE_COL, "total", "fraction"
    )


def sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-date sentinels per day offset column, and check its density before and after nulling them."""

    def audit_sentinels(days_df: DataFrame) -> DataFrame:
        row_count = F.col("row_count")
        sentinel_count = F.count_if(F.col(VALUE_COL) == MISSING_DATE_SENTINEL)
        counts_df = _count_suspect_and_missing(
            days_df,
            sentinel_count.alias("sentinel_count"),
            "missing_before",
            ATTRIBUTE_COL,
        )
        missing_before = F.col("missing_before")
        missing_after = F.col("missing_before") + F.col("sentinel_count")
        return counts_df.withColumns(
            {
                "missing_after": missing_after,
                "kept_before": is_dense_expr(missing_before, row_count),
                "kept_after": is_dense_expr(missing_after, row_count),
            }
        )

    previous_df = read_table(spark, data_dir, "previous_application")
    sources = {
        "applications": read_applications(spark, data_dir).select("days_employed"),
        "previous_application": previous_df.select(
            *get_day_offset_columns(previous_df)
        ),
    }
    return _audit_tables(sources, audit_sentinels, "source")


def finite_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows where unguarded division would make each derived ratio infinite instead of null.

    A ratio is `blocking` if it has such rows and is dense enough to be included in the feature table.
    """

    def audit_ratios(df: DataFrame, ratios: Sequence[Ratio]) -> DataFrame:
        ratios_df = df.select(
            *(ratio.column(allow_infinite=True).alias(ratio.name) for ratio in ratios)
        )
        infinite_count = F.count_if(F.abs(VALUE_COL) == INFINITY).alias(
            "infinite_count"
        )
        return _count_suspect_and_missing(
            ratios_df, infinite_count, "missing_count", "feature"
        )

    applications_df = read_applications(spark, data_dir)
    audit_dfs = [
        audit_ratios(
            clean_applications(applications_df, median_family_size(applications_df)),
            APPLICATION_RATIOS,
        ),
        audit_ratios(
            read_table(spark, data_dir, "previous_application"),
            [REQUESTED_TO_OFFERED_RATIO],
        ),
        audit_ratios(
            read_table(spark, data_dir, "installments_payments"), [PAID_TO_DUE_RATIO]
        ),
    ]
    is_blocking = (F.col("infinite_count") > 0) & is_dense_expr(
        F.col("missing_count"), F.col("row_count")
    )
    return union_all(audit_dfs).withColumn("blocking", is_blocking)


def _count_suspect_and_missing(
    numeric_df: DataFrame, suspect_count: Column, missing_col: str, name_col: str
) -> DataFrame:
    """Return `row_count`, `suspect_count` and the null count (as `missing_col`) per column of `numeric_df`."""
    features = FeatureFrame.of_columns(numeric_df, numeric_df.columns).carrying(
        is_row=F.lit(True)
    )
    row_count = F.count("is_row")
    return features.per_feature(
        row_count.alias("row_count"),
        suspect_count,
        (row_count - F.count(VALUE_COL)).alias(missing_col),
        name=name_col,
    )


def stack_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the train/test union, reporting row counts, label counts, overlapping IDs and mismatched columns.

    Raises an error if the union lost any rows.
    """
    raw_splits = {
        is_train: read_raw_table(spark, data_dir, name)
        for is_train, name in APPLICATION_TABLES.items()
    }
    splits = {
        is_train: conform_to_schema(raw_splits[is_train], name)
        for is_train, name in APPLICATION_TABLES.items()
    }
    union_df = union_with_tag(splits, IS_TRAIN_COL)
    source_counts, union_counts, shared_id_count = run_concurrently(
        spark,
        lambda: validate_row_counts(union_df, IS_TRAIN_COL, splits),
        union_df.groupBy(IS_TRAIN_COL)
        .agg(F.struct(F.count("*"), F.count(LABEL_COL)))
        .collect,
        splits[1]
        .select(APPLICANT_ID_COL)
        .intersect(splits[0].select(APPLICANT_ID_COL))
        .count,
    )
    mismatch_counts = {
        is_train: len(
            find_mismatched_columns(
                raw_splits[is_train], raw_splits[1 - is_train], ignore=[LABEL_COL]
            )
        )
        for is_train in raw_splits
    }
    return create_small_dataframe(
        spark,
        [
            (
                is_train,
                source_counts[is_train],
                *dict(union_counts).get(is_train, (0, 0)),
                shared_id_count,
                mismatch_counts[is_train],
            )
            for is_train in raw_splits
        ],
        f"{IS_TRAIN_COL} int, source_rows bigint, stacked_rows bigint, labelled_rows bigint,"
        "shared_ids bigint, unmatched_columns int",
    )


def history_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan rows, unmatched parents and the maximum rows per parent key for each history join."""
    history_tables = read_tables(spark, data_dir, [*_HISTORY_TABLES, "bureau_balance"])
    bureau_child_tables = {"bureau_balance": history_tables.pop("bureau_balance")}
    applicant_audit_df = link_audit(
        read_applications(spark, data_dir), history_tables, APPLICANT_ID_COL
    )
    return applicant_audit_df.unionByName(
        link_audit(history_tables["bureau"], bureau_child_tables, BUREAU_LOAN_ID_COL)
    )


def history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each application's rows with a non-null loan ID per history table, to find thin-file applicants.

    A count is null if the applicant has no rows in that table.
    """
    history_tables = read_tables(spark, data_dir, list(_HISTORY_TABLES))
    indicators_df = union_all(
        history_tables[table].select(
            APPLICANT_ID_COL, F.isnotnull(loan_id_col).cast("int").alias(count_col)
        )
        for table, (loan_id_col, count_col) in _HISTORY_TABLES.items()
    )
    count_cols = [count_col for _, count_col in _HISTORY_TABLES.values()]
    counts_df = indicators_df.groupBy(APPLICANT_ID_COL).agg(
        *(F.sum(count_col).alias(count_col) for count_col in count_cols)
    )
    joined_df = (
        read_applications(spark, data_dir)
        .select(*APPLICATION_KEY)
        .join(counts_df, APPLICANT_ID_COL, "left")
    )
    return joined_df.select(
        *APPLICATION_KEY,
        *count_cols,
        F.coalesce(*count_cols).isNotNull().alias("has_history"),
    )


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string column's exact cardinality and whether it is dropped, label encoded or one-hot encoded."""
    table_names = [
        "bureau",
        "previous_application",
        "pos_cash_balance",
        "credit_card_balance",
    ]
    sources = {
        "applications": read_applications(spark, data_dir),
        **read_tables(spark, data_dir, table_names),
    }
    return _audit_tables(sources, plan_encodings, "source")


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every input column, to identify constant and ID-like columns."""
    return _audit_tables(read_tables(spark, data_dir), estimate_distinct, "table_name")
