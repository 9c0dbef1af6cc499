"""Tests for the per-partition histograms of the nodes at one tree level. All rows are synthetic."""

from __future__ import annotations

import tracemalloc

import numpy as np

from riskloom.learning import banding, growth

ROWS, FEATURES, BANDS = 20_000, 40, 8


def test_deep_node_histograms_are_built_without_materialising_ancestor_row_indices():
    feature_bins = banding.FeatureBins(
        [np.arange(BANDS - 1.0)] * FEATURES, np.zeros(FEATURES, np.uint8)
    )
    binned_rows = np.random.default_rng(2).integers(
        0, BANDS, (ROWS, FEATURES), np.uint8
    )
    (block,) = banding._blocks(
        feature_bins,
        0.0,
        [(i % 3 == 0, row.tobytes(), 0) for i, row in enumerate(binned_rows)],
    )
    params = growth.TreeParams(
        4,
        min_leaf_rows=20,
        min_leaf_share=0,
        feature_share=1,
        row_share=1,
        max_step=4,
        seed=1,
    )
    nodes = [
        (
            0,
            (
                (feature_idx, 0, True),
                (feature_idx + 1, 6, False),
                (feature_idx + 2, 6, True),
            ),
        )
        for feature_idx in range(FEATURES - 2)
    ]
    tracemalloc.start()
    try:
        (histograms,) = growth._build_partition_histograms(
            params, FEATURES * BANDS, nodes, [block]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    for feature_idx, node_histogram in enumerate(histograms):
        first, second, third = block.bands[feature_idx : feature_idx + 3]
        node_mask = (first > 0) & (second <= 6) & (third > 6)
        bin_masks = [
            (column[node_mask] == bin_idx) & (bin_idx > 0)
            for column in block.bands
            for bin_idx in range(BANDS)
        ] + [node_mask[node_mask]]
        row_stats = np.array(
            [
                np.ones(node_mask.sum()),
                block.labels[node_mask] - 0.5,
                np.full(node_mask.sum(), 0.25),
            ]
        )
        np.testing.assert_array_equal(
            node_histogram, row_stats @ np.transpose(bin_masks)
        )
    assert peak_bytes < 150 * ROWS
