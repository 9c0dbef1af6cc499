"""Check that blocks with memory-mapped bins produce the same trees as in-memory blocks. All data is synthetic."""

from __future__ import annotations

import pickle
from pathlib import Path

import numpy as np
import pytest

from riskloom.learning import banding, growth
from riskloom.learning.boosting import Booster, BoostingSettings, BoostingDataset
from riskloom.sources.filesystem import HadoopPath
from tests.support.boosting import get_booster_state, make_labelled_matrix

SETTINGS = BoostingSettings(rounds=6, learning_rate=0.1, max_depth=2, row_share=0.9)


@pytest.fixture(scope="module")
def examples(spark):
    return BoostingDataset.of(make_labelled_matrix(spark), "y", 42)


def make_block(binned):
    bins = banding.FeatureBins(
        [np.arange(3.0)] * binned.shape[1], np.zeros(binned.shape[1], np.uint8)
    )
    (block,) = banding._blocks(
        bins, 0.0, [(0, row.astype(np.uint8).tobytes(), 0) for row in binned]
    )
    return block


def test_saved_block_is_pickled_without_bin_data(tmp_path):
    block = make_block(np.random.default_rng(0).integers(0, 4, (500, 300)))
    pickled = pickle.dumps(block.saved_in(str(tmp_path)).after([]))
    assert len(pickled) < 20 * 500
    for name in ("labels", "margins", "bands", "rare", "widths"):
        np.testing.assert_array_equal(
            getattr(pickle.loads(pickled), name), getattr(block, name)
        )


@pytest.mark.parametrize("rare_share", [0, 0.02, 1])
def test_variable_width_rows_are_stored_and_aggregated_without_padding(
    tmp_path, rare_share
):
    rng = np.random.default_rng(1)
    binned = rng.integers(1, 4, (900, 40)) * (rng.random((900, 40)) < rare_share)
    block = pickle.loads(pickle.dumps(make_block(binned).saved_in(str(tmp_path))))
    assert block.rare.size == np.count_nonzero(binned)
    row_indices = np.arange(0, 900, 2)
    weights = rng.random((2, 900))
    bin_masks = np.array(
        [
            (column[row_indices] == bin_index) & (bin_index > 0)
            for column in block.bands
            for bin_index in range(4)
        ]
    )
    expected = (
        np.vstack([np.ones(len(row_indices)), weights[:, row_indices]]) @ bin_masks.T
    )
    np.testing.assert_allclose(
        growth._build_histogram(block, row_indices, weights, 160)[:, :-1],
        expected,
        rtol=1e-12,
    )


def test_mapped_files_give_same_trees_and_are_written_once_and_removed_after_fit(
    examples, monkeypatch
):
    in_memory_booster = Booster.fit_examples(examples, SETTINGS)
    file_counts = {}
    original_remove = HadoopPath.remove

    def count_files_and_remove(path):
        directory = Path(path.uri().removeprefix("file:"))
        file_counts[directory] = len(path.children())
        original_remove(path)

    monkeypatch.setattr(HadoopPath, "remove", count_files_and_remove)
    monkeypatch.setattr(banding, "_ROWS_WORTH_MAPPING", 0)
    monkeypatch.setattr(banding, "_LEVELS_LEFT_UNCACHED", 0)
    monkeypatch.setattr(banding, "_LONGEST_LINEAGE", 2)
    assert get_booster_state(
        Booster.fit_examples(examples, SETTINGS)
    ) == get_booster_state(in_memory_booster)
    assert [
        (directory.exists(), count) for directory, count in file_counts.items()
    ] == [(False, 2 * examples.train.tasks)]


def test_evicted_blocks_are_recomputed_into_new_files(examples, monkeypatch):
    monkeypatch.setattr(banding, "_ROWS_WORTH_MAPPING", 0)
    with examples.train.anew(to_grow_on=True) as rows:
        original_blocks = rows.blocks.collect()
        for cached in (*rows._cached, rows._initial):
            cached.unpersist(blocking=True)
        for original, recomputed in zip(
            original_blocks, rows.blocks.collect(), strict=True
        ):
            assert original.files != recomputed.files and np.array_equal(
                original.rare, recomputed.rare
            )


def test_blocks_keep_bins_in_memory_when_shared_storage_is_not_mounted(
    examples, monkeypatch
):
    monkeypatch.setattr(banding, "_ROWS_WORTH_MAPPING", 0)
    monkeypatch.setattr(HadoopPath, "uri", lambda _: "hdfs://made-up-host/shared")
    with examples.train.anew(to_grow_on=True) as rows:
        assert {block.files for block in rows.blocks.collect()} == {None}
