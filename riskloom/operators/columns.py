"""Helpers for selecting columns by type or name. They only inspect the schema."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, NumericType, exclude)


def floating_columns(df: DataFrame) -> list[str]:
    return _columns_of_type(df, (DoubleType, FloatType), ())


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, StringType, exclude)


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain `substring`."""
    return [name for name in df.columns if substring in name]


def _columns_of_type(
    df: DataFrame, data_type: type | tuple[type, ...], exclude: Collection[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]
