"""A table of numeric features, packed into a single array column.

Hundreds of separate columns make joins, validation and aggregations expensive to plan and compile, and
names derived from category values can violate Spark's column naming rules. A single array column keeps the
query plan size independent of the number of features and allows any string as a feature name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import INFINITY
from riskloom.functions.sql_text import array_literal, double_array, quoted
from riskloom.operators.columns import numeric_columns
from riskloom.operators.reshape import SLOT_COL, VALUE_COL, lookup_slot_name, unpack
from riskloom.workspace import checkpoint

FEATURE_COL = "feature"
FEATURES_COL = "features"

_MAX_STEM_LENGTH = 80
# Codegen puts all slices in a single method, and the JVM does not JIT-compile very large methods.
_MAX_SLICES = 12


def to_column_name(feature: str) -> str:
    """Return the column name used for a feature in wide format.

    Category values can differ only by case or contain characters that file formats reject. Such names are
    sanitized and suffixed with a hash of the original, so they are unique and remain stable when other
    features are added or removed.
    """
    stem = re.sub(r"[^a-z0-9_]+", "_", feature.lower())[:_MAX_STEM_LENGTH]
    if stem == feature:
        return feature
    return f"{stem}_{hashlib.blake2s(feature.encode(), digest_size=5).hexdigest()}"


def _filter_feature_array(keep_mask: Sequence[bool]) -> Column:
    """Apply `keep_mask` to the feature array. Prefer `slice` for a few runs, as `filter` is interpreted per element."""
    runs = [
        list(slots)
        for keep, slots in groupby(range(len(keep_mask)), lambda slot: keep_mask[slot])
        if keep
    ]
    if 0 < len(runs) <= _MAX_SLICES:
        return F.concat(*(F.slice(FEATURES_COL, run[0] + 1, len(run)) for run in runs))
    mask_array = array_literal(keep_mask, "boolean")
    return F.filter(FEATURES_COL, lambda _, slot: mask_array[slot])


@dataclass(frozen=True)
class FeatureFrame:
    """Wraps a DataFrame whose `features` array holds one nullable double for each entry in `names`.

    All other columns, such as keys and the label, are passthrough (`carried`) columns and never treated as features.
    """

    frame: DataFrame
    names: tuple[str, ...]

    @classmethod
    def compute(
        cls, df: DataFrame, definitions: Mapping[str, str], carry: Sequence[str] = ()
    ) -> FeatureFrame:
        """Compute each named feature from its SQL expression over `df`."""
        features_sql = f"{double_array(definitions.values())} AS {FEATURES_COL}"
        return cls(df.selectExpr(*map(quoted, carry), features_sql), tuple(definitions))

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()
    ) -> FeatureFrame:
        return cls.compute(df, {name: quoted(name) for name in columns}, carry)

    @classmethod
    def of_numeric(
        cls, df: DataFrame, exclude: Collection[str], carry: Sequence[str] = ()
    ) -> FeatureFrame:
        """Build features from all numeric columns not in `exclude`, which is required to prevent label leakage."""
        return cls.of_columns(df, numeric_columns(df, exclude), carry)

    @classmethod
    def from_wide(cls, wide_df: DataFrame, names: Sequence[str]) -> FeatureFrame:
        """Pack a wide-format DataFrame into a `FeatureFrame`. This is the inverse of `wide`."""
        columns = {name: to_column_name(name) for name in names}
        feature_columns = set(columns.values())
        carry = [column for column in wide_df.columns if column not in feature_columns]
        return cls.compute(
            wide_df, {name: quoted(column) for name, column in columns.items()}, carry
        )

    @property
    def carried(self) -> list[str]:
        return [name for name in self.frame.columns if name != FEATURES_COL]

    def where(self, condition: Column) -> FeatureFrame:
        return replace(self, frame=self.frame.where(condition))

    def carrying(self, **columns: Column) -> FeatureFrame:
        """Add or replace passthrough columns."""
        return replace(self, frame=self.frame.withColumns(columns))

    def carry_only(self, *columns: str) -> FeatureFrame:
        return replace(self, frame=self.frame.select(*columns, FEATURES_COL))

    def checkpoint(self) -> FeatureFrame:
        """Materialize the table to shared storage so that repeated reads do not recompute it."""
        return replace(self, frame=checkpoint(self.frame))

    def select(self, names: Collection[str]) -> FeatureFrame:
        """Select the given features, preserving their current order."""
        if missing := set(names).difference(self.names):
            raise ValueError(f"The table lacks the features {sorted(missing)}")
        if len(names) == len(self.names):
            return self
        df = self.frame.withColumn(
            FEATURES_COL, _filter_feature_array([name in names for name in self.names])
        )
        return FeatureFrame(df, tuple(name for name in self.names if name in names))

    def arrange(self, names: Sequence[str]) -> FeatureFrame:
        """Select the given features in the order specified."""
        slots = {name: slot for slot, name in enumerate(self.names)}
        return self.compute(
            self.frame,
            {name: f"{FEATURES_COL}[{slots[name]}]" for name in names},
            self.carried,
        )

    def map(
        self, func: Callable[..., Column], *constants: Mapping[str, float | None]
    ) -> FeatureFrame:
        """Apply `func(value, ...)` to every value, passing its feature's entry from each mapping in `constants`."""
        arrays = [
            array_literal((mapping[name] for name in self.names), "double")
            for mapping in constants
        ]
        transformed = F.transform(
            FEATURES_COL,
            lambda value, slot: func(value, *(array[slot] for array in arrays)),
        )
        return replace(self, frame=self.frame.withColumn(FEATURES_COL, transformed))

    def widen(self, blocks: Sequence[FeatureFrame], key: str) -> FeatureFrame:
        """Left join `blocks` on `key` and append their features, using nulls for unmatched rows.

        Each block must have at most one row per `key`. Blocks grow with the data, so they are never broadcast.
        A block that was just aggregated by `key` is already partitioned by it and joins without another shuffle.
        """
        names = sum((block.names for block in blocks), self.names)
        if len(set(names)) < len(names):
            raise ValueError(
                f"Features occur twice: {sorted({n for n in names if names.count(n) > 1})}"
            )
        df, array_exprs = self.frame, [FEATURES_COL]
        for i, block in enumerate(blocks):
            block_df = block.frame.selectExpr(
                quoted(key), f"{FEATURES_COL} AS block_{i}"
            )
            df = df.join(block_df.hint("merge"), key, "left")
            array_exprs.append(f"coalesce(block_{i}, {block._all_null()})")
        joined_df = df.selectExpr(
            *map(quoted, self.carried),
            f"concat({', '.join(array_exprs)}) AS {FEATURES_COL}",
        )
        return FeatureFrame(joined_df, names)

    def require_finite(self) -> FeatureFrame:
        """Add a check that fails any job reading an infinite or NaN value and names the offending features.

        The check is evaluated lazily as rows are computed, so it needs no extra pass over the data.
        """
        has_non_finite = (F.array_max(FEATURES_COL) >= INFINITY) | (
            F.array_min(FEATURES_COL) == -INFINITY
        )
        names = array_literal(self.names, "string")
        non_finite_names = F.zip_with(
            FEATURES_COL,
            names,
            lambda value, name: F.when(F.abs(value) >= INFINITY, name),
        )
        error = F.raise_error(
            F.concat(
                F.lit("Features are not finite: "), F.array_join(non_finite_names, ", ")
            )
        )
        return replace(
            self,
            frame=self.frame.withColumn(
                FEATURES_COL,
                F.when(has_non_finite, error).otherwise(F.col(FEATURES_COL)),
            ),
        )

    def cells(self) -> DataFrame:
        """Explode to one row per input row and feature: passthrough columns, the feature index `slot`, and `value`."""
        return unpack(self.frame, FEATURES_COL, len(self.names))

    def long(self, keys: Sequence[str], name: str = FEATURE_COL) -> DataFrame:
        """Unpivot to long format, with one row per input row and feature: `keys`, the feature name, and `value`."""
        return self.cells().select(*keys, lookup_slot_name(self.names, name), VALUE_COL)

    def wide(self) -> DataFrame:
        """Convert to wide format: the passthrough columns, then one column per feature, named by `to_column_name`."""
        feature_exprs = (
            f"{FEATURES_COL}[{slot}] AS {quoted(to_column_name(name))}"
            for slot, name in enumerate(self.names)
        )
        return self.frame.selectExpr(*map(quoted, self.carried), *feature_exprs)

    def per_feature(self, *aggregates: Column, name: str = FEATURE_COL) -> DataFrame:
        """Aggregate `cells` by feature in one pass, returning one row per feature with its name.

        An all-null row is appended so that every feature appears in the output even if the table is empty.
        The aggregates must therefore ignore nulls.
        """
        null_row_df = self.frame.sparkSession.range(1, numPartitions=1).selectExpr(
            f"{self._all_null()} AS {FEATURES_COL}"
        )
        cells_df = replace(
            self, frame=self.frame.unionByName(null_row_df, allowMissingColumns=True)
        ).cells()
        return (
            cells_df.groupBy(SLOT_COL)
            .agg(*aggregates)
            .select(lookup_slot_name(self.names, name), "*")
            .drop(SLOT_COL)
        )

    def _all_null(self) -> str:
        return f"array_repeat(double(NULL), {len(self.names)})"
