"""Tests for vectorised tree prediction. The trees and rows are synthetic."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from riskloom.learning.tree_sums import TreeArrays

ROWS, FEATURES = 20_000, 6


def make_unbalanced_tree(rng, num_splits):
    num_nodes = 2 * num_splits + 1
    leaves = [0]
    depths = {0: 0}
    thresholds = np.full(num_nodes, np.inf)
    left_children = np.arange(num_nodes)
    for left in range(1, num_nodes, 2):
        node = leaves.pop(rng.integers(min(len(leaves), 4)))
        thresholds[node], left_children[node] = rng.integers(0, 62) / 2, left
        depths[left] = depths[left + 1] = depths[node] + 1
        leaves += [left, left + 1]
    return TreeArrays(
        max(depths.values()),
        rng.integers(0, FEATURES, num_nodes),
        thresholds,
        left_children,
        rng.normal(size=num_nodes),
    )


def predict_by_traversal(tree, row):
    node = 0
    while tree.lefts[node] != node:
        node = tree.lefts[node] + (row[tree.slots[node]] > tree.cuts[node])
    return tree.values[node]


@pytest.mark.parametrize("kind", [np.uint8, float])
@pytest.mark.parametrize("splits", [0, 1, 127, 128])
def test_predict_matches_row_by_row_traversal(kind, splits):
    rng = np.random.default_rng(splits)
    tree = make_unbalanced_tree(rng, splits)
    columns = (rng.integers(0, 128, (FEATURES, ROWS)) / 4).astype(kind)
    assert tree.predict(columns)[::7].tolist() == [
        predict_by_traversal(tree, row) for row in columns.T[::7]
    ]


def test_small_tree_prediction_avoids_per_row_index_arrays():
    rng = np.random.default_rng(0)
    tree = make_unbalanced_tree(rng, 63)
    columns = rng.integers(0, 32, (FEATURES, ROWS), np.uint8)
    tracemalloc.start()
    try:
        predictions, (_, peak_bytes) = (
            tree.predict(columns),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * predictions.nbytes
