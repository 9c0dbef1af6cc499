"""Categorical encoding for string columns. Level matching is always case- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted, text_literal
from riskloom.operators.columns import numeric_columns, string_columns
from riskloom.operators.missing import (
    SPARSE_THRESHOLD_PERCENT,
    drop_sparse_columns,
    is_dense_expr,
)
from riskloom.operators.reshape import (
    ATTRIBUTE_COL,
    SLOT_COL,
    VALUE_COL,
    lookup_by_slot,
    cells,
    lookup_slot_name,
    pad_slots_with_nulls,
)

LEVEL_COL = "level"
MISSING_LEVEL = "MISSING"
NULL_INDICATOR_SUFFIX = "nan"

# Each level becomes a column, so exceeding this limit suggests an ID or free-text column was included by mistake.
MAX_LEVELS_SETTING = "spark.riskloom.maxLevels"
_DEFAULT_MAX_LEVELS = "10000"


class NullPolicy(StrEnum):
    """How a null category is encoded."""

    AS_LEVEL = "as_level"
    """Treat null as the regular level `MISSING`, which gets a code or an indicator only if it occurs."""

    APART = "apart"
    """Encode null as -1 in binary columns. One-hot encoded columns always get a `<column>_nan` indicator."""


def aggregate_by_level(
    frame: DataFrame,
    columns: Sequence[str],
    aggregates: Sequence[Column] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return `row_count` and `aggregates` for each observed `attribute` and `level`, including the null level."""
    grouped = cells(frame, columns, keep, "string").groupBy(
        SLOT_COL, F.col(VALUE_COL).alias(LEVEL_COL)
    )
    return (
        grouped.agg(F.count("*").alias("row_count"), *aggregates)
        .select(lookup_slot_name(columns), "*")
        .drop(SLOT_COL)
    )


def plan_encodings(frame: DataFrame) -> DataFrame:
    """Return the exact `level_count` (including null), `has_null` and `encoding` of each string column.

    The encoding is `dropped`, `binary` or `indicators`, following the same rules as `FeatureLayout`.
    """
    columns = string_columns(frame)
    levels_df = (
        cells(frame, columns, value_type="string")
        .groupBy(SLOT_COL, VALUE_COL)
        .agg(F.count("*").alias("rows"))
    )
    level_count = F.count("rows")
    null_count = F.coalesce(F.sum(F.when(F.isnull(VALUE_COL), F.col("rows"))), F.lit(0))
    encoding = F.when(~is_dense_expr(null_count, F.sum("rows")), "dropped").when(
        level_count <= 2, "binary"
    )
    return (
        pad_slots_with_nulls(levels_df, len(columns))
        .groupBy(SLOT_COL)
        .agg(
            level_count.alias("level_count"),
            (null_count > 0).alias("has_null"),
            encoding.otherwise("indicators").alias("encoding"),
        )
        .select(lookup_slot_name(columns), "level_count", "has_null", "encoding")
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """Encodes string columns using the levels learned by `fit`.

    A column with at most two distinct values, including null, is label-encoded as 0 or 1 in code-point order.
    Other columns are one-hot encoded, with one `<column>_<level>` indicator per level. Levels not seen during
    fitting get a null code, or 0 in all indicators.
    """

    levels: dict[str, list[str | None]]
    nulls: NullPolicy = NullPolicy.AS_LEVEL
    missing_level: str = MISSING_LEVEL

    @classmethod
    def fit(
        cls,
        frame: DataFrame,
        columns: Sequence[str],
        nulls: NullPolicy = NullPolicy.AS_LEVEL,
        missing_level: str = MISSING_LEVEL,
        max_levels: int | None = None,
    ) -> CategoryEncoder:
        """Learn all columns' levels in one pass. Raise if the total exceeds `max_levels` (default: session config)."""
        max_levels = max_levels or int(
            frame.sparkSession.conf.get(MAX_LEVELS_SETTING, _DEFAULT_MAX_LEVELS)
        )
        if not columns:
            return cls({}, nulls, missing_level)
        vocabulary_df = aggregate_by_level(frame, columns).select(
            ATTRIBUTE_COL, LEVEL_COL
        )
        level_rows = (
            vocabulary_df.orderBy(ATTRIBUTE_COL, LEVEL_COL)
            .limit(max_levels + 1)
            .collect()
        )
        if len(level_rows) > max_levels:
            top_column, cardinality = (
                vocabulary_df.groupBy(ATTRIBUTE_COL)
                .count()
                .orderBy(F.desc("count"))
                .first()
            )
            message = (
                f"More than {max_levels} levels to encode (see {MAX_LEVELS_SETTING})"
            )
            raise ValueError(f"{message}; {top_column} alone has {cardinality}")
        levels = {
            name: [level for column, level in level_rows if column == name]
            for name in columns
        }
        return cls(levels, nulls, missing_level)

    def definitions(self) -> dict[str, str]:
        """Return a mapping from encoded feature name to SQL expression."""
        encode = (
            self._null_as_level
            if self.nulls == NullPolicy.AS_LEVEL
            else self._null_apart
        )
        return {
            feature: sql
            for name in self.levels
            for feature, sql in encode(name).items()
        }

    def _null_as_level(self, name: str) -> dict[str, str]:
        filled_sql = f"coalesce({quoted(name)}, {text_literal(self.missing_level)})"
        levels = sorted(
            {
                self.missing_level if level is None else level
                for level in self.levels[name]
            }
        )
        conditions = {
            level: f"{filled_sql} = {text_literal(level)}" for level in levels
        }
        return (
            {name: _binary_code_sql(dict(enumerate(conditions.values())))}
            if len(conditions) <= 2
            else _one_hot_sql(name, conditions)
        )

    def _null_apart(self, name: str) -> dict[str, str]:
        column, levels = quoted(name), self.levels[name]
        conditions = {
            level: f"{column} <=> {text_literal(level)}"
            for level in sorted(set(levels) - {None})
        }
        if len(levels) <= 2:
            null_condition = {-1: f"{column} IS NULL"} if None in levels else {}
            return {
                name: _binary_code_sql(
                    null_condition | dict(enumerate(conditions.values()))
                )
            }
        # A level equal to the suffix would collide with the null indicator's name, so both share one indicator.
        suffix = text_literal(NULL_INDICATOR_SUFFIX)
        return _one_hot_sql(
            name,
            conditions
            | {NULL_INDICATOR_SUFFIX: f"coalesce({column}, {suffix}) = {suffix}"},
        )


def _binary_code_sql(conditions: dict[int, str]) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {code}" for code, condition in conditions.items()
    )
    return f"CASE {branches} END" if conditions else "CAST(NULL AS INT)"


def _one_hot_sql(name: str, conditions: dict[str, str]) -> dict[str, str]:
    return {
        f"{name}_{level}": f"CAST({condition} AS INT)"
        for level, condition in conditions.items()
    }


@dataclass(frozen=True)
class FeatureLayout:
    """The model features derived from a table: its non-sparse numeric columns and encoded non-sparse string columns."""

    numeric: list[str]
    encoder: CategoryEncoder

    @classmethod
    def fit(
        cls,
        frame: DataFrame,
        exclude: Collection[str],
        nulls: NullPolicy = NullPolicy.AS_LEVEL,
        sparse_percent: float = SPARSE_THRESHOLD_PERCENT,
    ) -> FeatureLayout:
        """Fit the layout on all columns except those in `exclude`, which must list the keys and the label.

        Sparse columns are dropped before levels are collected, to avoid shuffling mostly null free-text columns.
        """
        dense_df = drop_sparse_columns(frame.drop(*exclude), threshold=sparse_percent)
        return cls(
            numeric_columns(dense_df),
            CategoryEncoder.fit(dense_df, string_columns(dense_df), nulls),
        )

    @classmethod
    def from_dict(cls, data: dict) -> FeatureLayout:
        encoder_kwargs = data["encoder"] | {
            "nulls": NullPolicy(data["encoder"]["nulls"])
        }
        return cls(data["numeric"], CategoryEncoder(**encoder_kwargs))

    def definitions(self) -> dict[str, str]:
        """Return a mapping from feature name to SQL expression."""
        return {
            name: quoted(name) for name in self.numeric
        } | self.encoder.definitions()


def encode_by_first_appearance(
    frame: DataFrame, columns: Sequence[str], keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Label-encode the binary columns in `columns` in order of first appearance, sorted by `order_by`.

    A column is binary if it has at most two distinct values, including null. Returns one row per input row and
    binary column (`attribute`). `code` is 0 for the first value, even if it is null, and 1 for the other.
    `code_null_apart` encodes null as -1 and numbers only the non-null values.
    """
    binary_columns_df = (
        aggregate_by_level(frame, columns)
        .groupBy(ATTRIBUTE_COL)
        .count()
        .where(F.col("count") <= 2)
    )
    names = [row[ATTRIBUTE_COL] for row in binary_columns_df.collect()]
    value = F.col(VALUE_COL)
    first_values_df = frame.agg(
        F.array(*(F.min_by(quoted(name), order_by) for name in names)),
        F.array(
            *(
                F.min_by(quoted(name), F.when(F.isnotnull(quoted(name)), order_by))
                for name in names
            )
        ),
    )
    first_value, first_non_null = (
        lookup_by_slot(levels, "string") for levels in first_values_df.first()
    )
    return cells(frame, names, keys, "string").select(
        *keys,
        lookup_slot_name(names),
        (~value.eqNullSafe(first_value)).cast("int").alias("code"),
        F.coalesce((value != first_non_null).cast("int"), F.lit(-1)).alias(
            "code_null_apart"
        ),
    )
