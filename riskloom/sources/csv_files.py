"""Read and write UTF-8 CSV files with headers so that strings round-trip unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from riskloom.functions.csv_text import (
    NULL_TOKENS,
    is_decimal,
    missing_to_null,
    parse,
    split_fields,
)
from riskloom.functions.sql_text import quoted, text_literal
from riskloom.operators.reshape import SLOT_COL, VALUE_COL, cells

# If true, null tokens such as NA and NULL are also read as null in string columns, rather than as categories.
MISSING_IN_TEXT_SETTING = "spark.riskloom.csv.missingInText"

# A quote is escaped by doubling it. Without the last option, NUL would act as an escape character too.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# `enforceSchema` is off so that a file with a mismatched header fails instead of misaligning columns.
READ_OPTIONS = _DIALECT | {"mode": "FAILFAST", "enforceSchema": "false"}
WRITE_OPTIONS = _DIALECT | {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _needs_multiline(spark: SparkSession, path: str) -> bool:
    """Return whether any line is an incomplete record, meaning the files cannot be split on line breaks.

    Multiline mode reads each file in a single task, so it is used only when needed. This check is distributed.
    """
    line = F.col("value")
    return (
        not spark.read.text(path)
        .where(line.contains('"') & split_fields(line).isNull())
        .isEmpty()
    )


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV that matches `schema` exactly and stores nulls as empty fields, as this library's exports do."""
    has_string_cols = any(isinstance(field.dataType, StringType) for field in schema)
    return spark.read.options(
        **READ_OPTIONS, multiLine=has_string_cols and _needs_multiline(spark, path)
    ).csv(path, schema)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read an arbitrary CSV file or directory and lowercase its column names.

    Columns in `column_types` are cast to those types. The rest are inferred from all their values, which costs an
    extra pass. Set `multiline` to state whether quoted fields contain line breaks and skip the detection pass.
    """
    multiline = _needs_multiline(spark, path) if multiline is None else multiline
    raw_df = spark.read.options(**READ_OPTIONS, multiLine=multiline).csv(path)
    raw_df = raw_df.toDF(*(name.lower() for name in raw_df.columns))
    declared_types = dict(column_types or {})
    undeclared_cols = [name for name in raw_df.columns if name not in declared_types]
    return cast_string_columns(
        raw_df, declared_types | infer_types(raw_df, undeclared_cols)
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest of `bigint`, `double` and `string` that fits all values of each string column."""
    if not columns:
        return {}
    value = missing_to_null(F.col(VALUE_COL))
    all_integers = F.bool_and(parse(value, "bigint").isNotNull())
    all_decimals = F.bool_and(is_decimal(value))
    inferred_df = (
        cells(df, columns, value_type="string")
        .where(value.isNotNull())
        .groupBy(SLOT_COL)
        .agg(
            F.when(all_integers, "bigint")
            .when(all_decimals, "double")
            .otherwise("string")
        )
    )
    types_by_index = dict(inferred_df.collect())
    return {
        name: types_by_index.get(index, "double") for index, name in enumerate(columns)
    }


def cast_string_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to `column_types`. An unparseable number that is not a null token fails the job."""
    nullify_string_tokens = (
        df.sparkSession.conf.get(MISSING_IN_TEXT_SETTING, "false").lower() == "true"
    )
    return df.selectExpr(
        *(
            f"{_build_cast_sql(name, column_types[name], nullify_string_tokens)} AS {quoted(name)}"
            for name in df.columns
        )
    )


def _build_cast_sql(name: str, data_type: str, nullify_string_tokens: bool) -> str:
    column = quoted(name)
    null_tokens = ", ".join(map(text_literal, NULL_TOKENS))
    if data_type == "string":
        return (
            f"CASE WHEN {column} NOT IN ({null_tokens}) THEN {column} END"
            if nullify_string_tokens
            else column
        )
    # Tools without nullable integers write 3 as 3.0.
    integer_sql = f"regexp_replace({column}, '[.]0*$', '')"
    error_sql = f"raise_error(concat({text_literal(f'{name} is not a valid {data_type}: ')}, {column}))"
    cast_sql = f"coalesce(try_cast({column} AS {data_type}), try_cast({integer_sql} AS {data_type}), {error_sql})"
    return f"CASE WHEN {column} NOT IN ({null_tokens}) THEN {cast_sql} END"
