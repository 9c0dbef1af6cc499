"""Unpivot columns into rows, so that one small query plan can process any number of columns in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.sql_text import array_literal, array_of, quoted

SLOT_COL = "slot"
VALUE_COL = "value"
ATTRIBUTE_COL = "attribute"


def cells(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot `columns` into rows of `id_cols`, `slot` (the index in `columns`) and `value`, keeping nulls."""
    packed_df = df.selectExpr(
        *map(quoted, id_cols), f"{array_of(map(quoted, columns), value_type)} AS packed"
    )
    return unpack(packed_df, "packed", len(columns))


def unpack(df: DataFrame, array_col: str, length: int) -> DataFrame:
    """Explode a column of arrays, all of the given `length`, into one `slot` and `value` row per element."""
    # posexplode_outer avoids an emptiness check that would make Spark evaluate every array twice.
    exploded_df = df.selectExpr(
        "*", f"posexplode_outer({array_col}) AS ({SLOT_COL}, {VALUE_COL})"
    ).drop(array_col)
    return exploded_df if length else exploded_df.where(F.lit(False))


def pad_slots_with_nulls(df: DataFrame, num_slots: int) -> DataFrame:
    """Append one row per `slot` with all other columns null, so that empty slots still appear after grouping."""
    padding_df = df.sparkSession.range(num_slots, numPartitions=1).selectExpr(
        f"int(id) AS {SLOT_COL}"
    )
    return df.unionByName(padding_df, allowMissingColumns=True)


def lookup_by_slot(constants: Iterable, element_type: str = "double") -> Column:
    """Return an expression that indexes `constants` by the `slot` of an unpivoted row."""
    return array_literal(constants, element_type)[F.col(SLOT_COL)]


def lookup_slot_name(names: Iterable[str], alias: str = ATTRIBUTE_COL) -> Column:
    """Return an expression that maps the `slot` of an unpivoted row to its source column name."""
    return lookup_by_slot(names, "string").alias(alias)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs_by_tag: dict[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending `tag_col` with the key of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
