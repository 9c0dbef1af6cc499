"""Read the input tables from a data directory.

A table is a file or directory named `<name>.parquet` or `<name>.csv`, matched case-insensitively.
Declared columns are cast to their declared types. Extra columns are kept, and the jobs handle them by type.
NaN is converted to null on read, so null is the only missing value downstream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.functions.sql_text import quoted
from riskloom.operators.missing import nan_to_null
from riskloom.sources.csv_files import READ_OPTIONS, cast_string_columns, read_csv
from riskloom.sources.filesystem import HadoopPath
from riskloom.sources.schemas import TABLE_SCHEMAS, LENDING_TABLES
from riskloom.workspace import materialise

# Config key prefix: `<prefix>.<table>` sets whether that table's CSV files have line breaks in quoted fields.
MULTILINE_SETTING = "spark.riskloom.csv.multiline"
# These tables contain only numbers and one-letter codes, so multiline defaults to false for them.
_SINGLE_LINE_TABLES = ("bureau_balance", "installments_payments")


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path, preferring Parquet to CSV. Raises if the directory or the table is missing."""
    base_dir = str(data_dir).rstrip("/")
    if HadoopPath(spark, f"{base_dir}/{name}.parquet").exists():
        return f"{base_dir}/{name}.parquet"
    if not HadoopPath(spark, base_dir).exists():
        raise FileNotFoundError(f"The input folder {data_dir} does not exist")
    entries = {entry.lower(): entry for entry in HadoopPath(spark, base_dir).children()}
    for candidate in (f"{name}.parquet", f"{name}.csv"):
        if candidate in entries:
            return f"{base_dir}/{entries[candidate]}"
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def _is_csv(path: str) -> bool:
    return path.lower().endswith(".csv")


def _is_multiline(spark: SparkSession, name: str) -> bool | None:
    """Return the table's multiline setting, or None if it must be detected from the files."""
    setting = spark.conf.get(
        f"{MULTILINE_SETTING}.{name}", "false" if name in _SINGLE_LINE_TABLES else None
    )
    return None if setting is None else setting.lower() == "true"


def read_raw_table(
    spark: SparkSession, data_dir: str, name: str, reused: bool = False
) -> DataFrame:
    """Read a table without conforming it. If `reused`, CSV is parsed once and materialised as Parquet."""
    path = resolve_table_path(spark, data_dir, name)
    if not _is_csv(path):
        return spark.read.parquet(path)
    parsed_df = read_csv(spark, path, TABLE_SCHEMAS[name], _is_multiline(spark, name))
    return materialise(parsed_df, name) if reused else parsed_df


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Lowercase the column names, cast to the table's declared types and replace NaN with null."""
    declared_types = TABLE_SCHEMAS[name]
    target_dtypes = [
        (column.lower(), declared_types.get(column.lower(), actual_type))
        for column, actual_type in df.dtypes
    ]
    if target_dtypes != df.dtypes:
        df = df.selectExpr(
            *(
                f"CAST({quoted(source_col)} AS {data_type}) AS {quoted(target_col)}"
                for source_col, (target_col, data_type) in zip(
                    df.columns, target_dtypes
                )
            )
        )
    return nan_to_null(df)


def read_table(
    spark: SparkSession, data_dir: str, name: str, reused: bool = False
) -> DataFrame:
    """Read an input table and conform it to its schema. Set `reused` if it will be scanned more than once."""
    return conform_to_schema(read_raw_table(spark, data_dir, name, reused), name)


def read_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = LENDING_TABLES,
    reused: bool = False,
) -> dict[str, DataFrame]:
    """Read input tables concurrently and return them keyed by name. Defaults to all eight lending tables."""
    dfs = map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name, reused), names
    )
    return dict(zip(names, dfs))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table's existing and new files as a stream, cast to its declared types.

    The columns come from the existing files, or from the declared schema if there are no files yet.
    """
    path = resolve_table_path(spark, data_dir, name)
    has_files = any(
        not entry.startswith(("_", ".")) for entry in HadoopPath(spark, path).children()
    )
    column_types = (
        dict(read_raw_table(spark, data_dir, name).dtypes)
        if has_files
        else TABLE_SCHEMAS[name]
    )
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a plain path to a single file, but a glob can match a file or a directory.
    glob_pattern = f"{path[:-1]}[{path[-1]}]"
    if _is_csv(path):
        # Future files cannot be scanned for quoted line breaks, so assume multiline unless it is disabled.
        reader = reader.options(
            **READ_OPTIONS, multiLine=_is_multiline(spark, name) is not False
        )
        stream_df = cast_string_columns(
            reader.schema(_to_ddl(dict.fromkeys(column_types, "string"))).csv(
                glob_pattern
            ),
            column_types,
        )
    else:
        stream_df = reader.schema(_to_ddl(column_types)).parquet(glob_pattern)
    return conform_to_schema(stream_df, name)


def _to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(column)} {data_type}" for column, data_type in column_types.items()
    )
