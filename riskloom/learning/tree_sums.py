"""Array-based regression trees and weighted tree ensembles."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskloom.learning.vectors import by_feature
from riskloom.operators.features import FEATURES_COL
from riskloom.operators.reshape import create_small_dataframe
from riskloom.workers import ship_library

_MIN_ROWS_FOR_COLUMN_SCAN = 8000
_TREE_SCHEMA = "round int, weight double, depth int, slots array<int>, cuts array<double>, lefts array<int>, values array<double>"


@dataclass(frozen=True, eq=False)
class TreeArrays:
    """A regression tree stored as parallel arrays, with the root at index 0.

    A row goes to node `lefts[i]` if its feature value is at most the threshold `cuts[i]`, else to `lefts[i] + 1`.
    A leaf has an infinite threshold and points to itself.
    """

    depth: int
    slots: np.ndarray
    cuts: np.ndarray
    lefts: np.ndarray
    values: np.ndarray

    def numNodes(self) -> int:
        """Return the number of nodes, including leaves. Named to match MLlib's tree API."""
        return len(self.values)

    @property
    def is_split(self) -> np.ndarray:
        return np.isfinite(self.cuts)

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf value. `columns` has shape (features, rows)."""
        num_rows = columns.shape[1]
        if num_rows >= _MIN_ROWS_FOR_COLUMN_SCAN and 1 < self.numNodes() <= 256:
            return self.values.take(self._leaves_below(0, columns))
        flat_values = columns.ravel()
        offsets = self.slots * num_rows
        rows = np.arange(num_rows)
        node = np.zeros(num_rows, np.intp)
        for _ in range(self.depth):
            node = self.lefts.take(node) + (
                flat_values.take(offsets.take(node) + rows) > self.cuts.take(node)
            )
        return self.values.take(node)

    def _leaves_below(self, node: int, columns: np.ndarray) -> np.ndarray | np.uint8:
        """Return the index of the leaf that each row would reach from `node`, as uint8.

        For a small tree, comparing whole columns at every split is faster than traversing it per row.
        """
        threshold = self.cuts[node].item()
        left_child = self.lefts[node].item()
        if left_child == node:
            return np.uint8(node)
        left_leaves = self._leaves_below(left_child, columns)
        right_leaves = self._leaves_below(left_child + 1, columns)
        # Compare bins against an integer threshold to avoid upcasting them to float64.
        goes_right = columns[self.slots[node]] > (
            math.floor(threshold)
            if columns.dtype == np.uint8
            else np.float64(threshold)
        )
        return left_leaves ^ ((left_leaves ^ right_leaves) * goes_right.view(np.uint8))


@dataclass(frozen=True)
class Tree:
    model: TreeArrays
    weight: float

    @property
    def split_slots(self) -> list[int]:
        return self.model.slots[self.model.is_split].tolist()

    def with_cuts(self, split_thresholds: Sequence[float]) -> Tree:
        cuts = self.model.cuts.copy()
        cuts[self.model.is_split] = split_thresholds
        return replace(self, model=replace(self.model, cuts=cuts))

    def splits(self) -> Iterator[tuple[int, float]]:
        """Return the feature index and threshold of each split."""
        return zip(self.split_slots, self.model.cuts[self.model.is_split].tolist())


def add_tree_outputs(
    margins: np.ndarray, trees: Sequence[Tree], columns: np.ndarray
) -> np.ndarray:
    for tree in trees:
        margins = margins + tree.weight * tree.model.predict(columns)
    return margins


def ensemble_margin(
    spark: SparkSession, base_margin: float, trees: Sequence[Tree]
) -> Column:
    """Return `base_margin` plus the weighted sum of the tree outputs for each row of a model matrix."""
    ship_library(spark)

    @F.arrow_udf("double")
    def predict_margin(features: pa.Array) -> pa.Array:
        return pa.array(
            add_tree_outputs(
                np.full(len(features), base_margin), trees, by_feature(features)
            )
        )

    return predict_margin(FEATURES_COL)


def save_trees(spark: SparkSession, trees: Sequence[Tree], path: str) -> None:
    rows = []
    for round_number, tree in enumerate(trees, 1):
        arrays = (
            tree.model.slots,
            tree.model.cuts,
            tree.model.lefts,
            tree.model.values,
        )
        rows.append(
            (
                round_number,
                float(tree.weight),
                tree.model.depth,
                *(array.tolist() for array in arrays),
            )
        )
    create_small_dataframe(spark, rows, _TREE_SCHEMA).write.parquet(path)


def load_trees(spark: SparkSession, path: str) -> tuple[Tree, ...]:
    rows = sorted(spark.read.parquet(path).collect())
    return tuple(
        Tree(TreeArrays(depth, *map(np.array, arrays)), weight)
        for _, weight, depth, *arrays in rows
    )
