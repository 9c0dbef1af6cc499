"""Parse CSV deliveries stored as a table of raw lines: `file_name`, `line_no` (1-based) and `line_text`.

Each line is parsed and validated independently, so even a very large file is processed in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.csv_text import (
    is_decimal,
    missing_to_null,
    parse,
    split_fields,
    unquote,
)
from riskloom.functions.sql_text import quoted
from riskloom.operators.ranking import top_k_per_group
from riskloom.workspace import materialise

FILE_NAME_COL = "file_name"
LINE_NO_COL = "line_no"
LINE_TEXT_COL = "line_text"
REJECT_REASON_COL = "problem"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as a table of numbered lines.

    Lines are numbered within each file split, then offset by the line count of the preceding splits.
    """
    metadata_exprs = (
        f"_metadata.file_name AS {FILE_NAME_COL}",
        "_metadata.file_block_start AS split",
    )
    raw_df = spark.read.text(path).selectExpr(
        *metadata_exprs,
        "monotonically_increasing_id() AS serial",
        f"value AS {LINE_TEXT_COL}",
    )
    lines_df = materialise(raw_df, "lines")
    cumulative_window = Window.partitionBy(FILE_NAME_COL).orderBy("split")
    splits_df = lines_df.groupBy(FILE_NAME_COL, "split").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    offsets_df = splits_df.select(
        FILE_NAME_COL,
        "split",
        (F.sum("lines").over(cumulative_window) - F.col("last")).alias("shift"),
    )
    return lines_df.join(offsets_df, [FILE_NAME_COL, "split"]).selectExpr(
        FILE_NAME_COL, f"serial + shift AS {LINE_NO_COL}", LINE_TEXT_COL
    )


def is_data_line() -> Column:
    """Return a predicate that excludes headers and empty lines."""
    return (F.col(LINE_NO_COL) > 1) & (F.col(LINE_TEXT_COL) != "")


def parse_lines(
    lines_df: DataFrame, column_types: Mapping[str, str], required: Sequence[str]
) -> DataFrame:
    """Parse data lines into the columns in `column_types`, recording any reject reason in `problem`.

    The reason is the first match among `malformed` (too many fields or misplaced quotes),
    `bad_number` and `missing_id` (a `required` column is null). All fields of a rejected line are null.
    Missing trailing fields are null.
    """
    raw_fields = F.transform(
        split_fields(F.col(LINE_TEXT_COL)),
        lambda field: missing_to_null(unquote(field)),
    )
    typed_cols = {
        name: parse(F.get("texts", i), data_type)
        for i, (name, data_type) in enumerate(column_types.items())
    }
    parse_failure_conditions = [
        f"(get(texts, {i}) IS NOT NULL AND {quoted(name)} IS NULL)"
        for i, name in enumerate(column_types)
    ]
    reject_reason_sql = f"""
        CASE WHEN texts IS NULL OR size(texts) > {len(column_types)} THEN 'malformed'
             WHEN {" OR ".join(parse_failure_conditions)} THEN 'bad_number'
             WHEN {" OR ".join(f"{quoted(name)} IS NULL" for name in required) or "false"} THEN 'missing_id'
        END"""
    valid_value_exprs = (
        f"if({REJECT_REASON_COL} IS NULL, {quoted(name)}, NULL) AS {quoted(name)}"
        for name in column_types
    )
    return (
        lines_df.where(is_data_line())
        .withColumn("texts", raw_fields)
        .withColumns(typed_cols)
        .withColumn(REJECT_REASON_COL, F.expr(reject_reason_sql))
        .selectExpr(
            FILE_NAME_COL,
            LINE_NO_COL,
            LINE_TEXT_COL,
            REJECT_REASON_COL,
            *valid_value_exprs,
        )
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation, with their source file name and line number."""
    return parsed_df.where(F.isnull(REJECT_REASON_COL)).drop(
        LINE_TEXT_COL, REJECT_REASON_COL
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text so they can be corrected and resubmitted."""
    return parsed_df.where(F.isnotnull(REJECT_REASON_COL)).select(
        FILE_NAME_COL, LINE_NO_COL, LINE_TEXT_COL, REJECT_REASON_COL
    )


def infer_file_types(lines_df: DataFrame) -> DataFrame:
    """Infer each file's schema as rows of `position`, `column_name`, `inferred_type` and `missing_count`.

    A column is `bigint` if it is non-empty and all integers with no missing values, `double` if all its values
    are numeric, and `string` otherwise. Malformed lines and lines with more fields than the header are ignored.
    Fields are pre-aggregated by each line's field count before the header join to avoid shuffling raw lines.
    """
    fields_df = lines_df.withColumn("fields", split_fields(F.col(LINE_TEXT_COL)))
    header_df = fields_df.where(
        (F.col(LINE_NO_COL) == 1) & (F.col(LINE_TEXT_COL) != "")
    ).select(
        FILE_NAME_COL,
        F.size("fields").alias("header_width"),
        F.posexplode_outer("fields").alias("place", "heading"),
    )
    value = F.col("text")
    field_counts_df = (
        fields_df.where(is_data_line())
        .select(FILE_NAME_COL, "fields", F.size("fields").alias("width"))
        .select(
            FILE_NAME_COL, "width", F.posexplode_outer("fields").alias("place", "field")
        )
        .withColumn("text", missing_to_null(unquote(F.col("field"))))
        .groupBy(FILE_NAME_COL, "width", "place")
        .agg(
            F.count("*").alias("lines"),
            F.count(value).alias("present"),
            F.count(parse(value, "bigint")).alias("integers"),
            F.count_if(is_decimal(value)).alias("numbers"),
        )
    )
    header_widths_df = header_df.where(F.col("place") == 0).select(
        FILE_NAME_COL, "header_width"
    )
    column_stats_df = (
        field_counts_df.join(header_widths_df, FILE_NAME_COL)
        .where(F.col("width") <= F.col("header_width"))
        .unionByName(header_df, allowMissingColumns=True)
        .groupBy(FILE_NAME_COL, "place")
        .agg(
            F.max("heading").alias("heading"),
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("lines", "present", "integers", "numbers")
            ),
        )
        # Every line has a first field, so the maximum count across positions is the file's line count.
        .selectExpr(
            "*",
            f"max(lines) OVER (PARTITION BY {FILE_NAME_COL}) - present AS missing_count",
        )
    )
    inferred_type = F.expr("""
        CASE WHEN present > 0 AND missing_count = 0 AND integers = present THEN 'bigint'
             WHEN numbers = present THEN 'double'
             ELSE 'string'
        END""")
    return column_stats_df.where(F.isnotnull("heading")).select(
        FILE_NAME_COL,
        (F.col("place") + 1).alias("position"),
        unquote(F.col("heading")).alias("column_name"),
        inferred_type.alias("inferred_type"),
        "missing_count",
    )


def get_first_data_lines(lines_df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` data lines of each file, numbered from 1 in `row_no`."""
    first_lines_df = top_k_per_group(
        lines_df.where(is_data_line()), FILE_NAME_COL, [LINE_NO_COL], limit, "row_no"
    )
    return first_lines_df.select(FILE_NAME_COL, "row_no", LINE_NO_COL, LINE_TEXT_COL)
