"""Helpers for running this package's Python code in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.sql_text import quoted
from riskloom.llm.texts import slice_by_bytes
from riskloom.workers import ship_library

TextFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, even where it is not installed.

    Also lowers the Arrow batch size unless the session already sets it. Several copies of each batch are held
    off-heap during transfer to Python, and a batch of texts would otherwise reach 64 MB.
    """
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
    ship_library(spark)


def named(column: str) -> Column:
    """Return the column with this exact name, treating dots and backticks literally."""
    return F.col(quoted(column))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with an empty string."""
    text = F.coalesce(named(text_column).cast("string"), F.lit(""))
    return docs.select(
        named(id_column).cast("long").alias("doc_id"), text.alias("text")
    ).where("doc_id IS NOT NULL")


def _append_result_columns(
    function: TextFunction,
    text: int,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch, text):
            yield pa.record_batch([*rows.columns, *function(rows.column(text))], names)


def with_text_results(
    docs: DataFrame, text_column: str, function: TextFunction, result_ddl: str
) -> DataFrame:
    """Apply `function` to batches of texts and append the resulting columns to `docs`, without a shuffle.

    `result_ddl` is the DDL schema of the new columns, which replace any existing columns of the same name.
    """
    prepare_workers(docs.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    input_df = docs.drop(*result_schema.names).withColumn(
        text_column, named(text_column).cast("string")
    )
    # Use positional names: Spark cannot pass a column to Python if its name is duplicated or has a dot or backtick.
    renamed_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    schema = StructType([*renamed_df.schema, *result_schema])
    result_df = renamed_df.mapInArrow(
        partial(
            _append_result_columns,
            function,
            input_df.columns.index(text_column),
            schema.names,
        ),
        schema,
    )
    return result_df.toDF(*input_df.columns, *result_schema.names)
