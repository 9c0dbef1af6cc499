"""Tests that the boosting scalability optimisations take effect without changing results. All data is synthetic."""

from __future__ import annotations

import gc
import time
import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import RDD

from riskloom.learning import banding, curves, growth
from riskloom.learning.boosting import Booster, BoostingSettings, BoostingDataset
from riskloom.workspace import checkpoint
from tests.support.comparing import pairwise_auc
from tests.support.frames import collect_column, make_feature_frame

_rng = np.random.default_rng(3)
X = np.column_stack(
    [_rng.integers(0, 9, 1500), _rng.random(1500) < 0.2, _rng.poisson(1, 1500)]
).astype(float)
Y = (
    _rng.random(1500) < 1 / (1 + np.exp(2 - 0.3 * X[:, 0] - X[:, 1] * X[:, 2]))
).astype(int)


@pytest.fixture(scope="module")
def matrix(spark):
    return make_feature_frame(spark, dict(zip("abc", X.T)), y=Y).checkpoint()


def brute_force_newton_steps(x, y, sampled, depth):
    """Return each row's Newton step from a margin of 0, using an exhaustive split search on the sampled rows."""
    steps = np.full(len(y), 4 * y[sampled].mean() - 2)
    candidate_splits = [
        column <= threshold for column in x.T for threshold in np.unique(column)
    ]
    valid_splits = [
        left
        for left in candidate_splits
        if 20 <= (left & sampled).sum() <= sampled.sum() - 20
    ]
    if depth and valid_splits:
        left = min(
            valid_splits,
            key=lambda split: sum(
                y[s & sampled].var() * (s & sampled).sum() for s in (split, ~split)
            ),
        )
        for side in (left, ~left):
            steps[side] = brute_force_newton_steps(
                x[side], y[side], sampled[side], depth - 1
            )
    return steps


@pytest.mark.parametrize("merged_directly", [16, 0])
def test_trees_with_shared_histograms_match_exhaustive_search(
    matrix, monkeypatch, merged_directly
):
    monkeypatch.setattr(growth, "_TASKS_MERGED_DIRECTLY", merged_directly)
    monkeypatch.setattr(growth, "_BYTES_OF_A_RESULT", 2000)
    params = growth.TreeParams(
        3,
        min_leaf_rows=20,
        min_leaf_share=0,
        feature_share=1,
        row_share=0.9,
        max_step=4,
        seed=1,
    )
    with banding.BinnedRows(
        matrix, "y", len(Y), banding.FeatureBins.fit(matrix, len(Y), 1), 0.0
    ) as rows:
        trees = growth.grow_trees(rows, params, range(3))
        blocks = rows.blocks.collect()
    bins = np.hstack([block.bands for block in blocks])
    labels = np.hstack([block.labels for block in blocks])
    assert len(blocks) > 1 and sorted(zip(*bins, labels)) == sorted(zip(*X.T, Y))
    for tree_index, tree in enumerate(trees):
        sampled = np.hstack(
            [
                params.random(tree_index, block.number).random(len(block.labels)) < 0.9
                for block in blocks
            ]
        )
        expected = brute_force_newton_steps(bins.T, labels, sampled, 3)
        np.testing.assert_allclose(
            tree.predict(bins)[sampled], expected[sampled], atol=1e-9
        )


def test_fit_checkpoints_at_most_once_and_unpersists_rdds(spark, matrix, monkeypatch):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    jsc = spark.sparkContext._jsc
    checkpoints_before = set(checkpoint_dir.iterdir())
    cached_before = set(jsc.getPersistentRDDs())
    settings = BoostingSettings(rounds=11, learning_rate=1.0, max_depth=1)
    booster = Booster.fit(matrix, "y", settings)
    assert (
        len(set(checkpoint_dir.iterdir()) - checkpoints_before) <= 1
        and set(jsc.getPersistentRDDs()) <= cached_before
    )
    monkeypatch.setattr(banding, "_LONGEST_LINEAGE", 4)
    scores = [
        collect_column(model.score(matrix), "probability")
        for model in (booster, Booster.fit(matrix, "y", settings))
    ]
    np.testing.assert_array_equal(*scores)


def test_auc_by_round_is_exact_with_tied_margins_across_ranges(matrix, monkeypatch):
    monkeypatch.setattr(curves, "_ROWS_OF_A_RANGE", 200)
    booster = Booster.fit(
        matrix, "y", BoostingSettings(rounds=3, learning_rate=1.0, max_depth=2)
    )
    margins = np.cumsum([tree.model.predict(X.T) for tree in booster.trees], axis=0)
    assert booster.auc_by_round(matrix, "y") == pytest.approx(
        [pairwise_auc(Y, margin) for margin in margins]
    )
    assert booster.auc_by_round(matrix.where(matrix.frame["id"] < 0), "y") == [None] * 3


def test_shallow_trees_do_not_persist_rows_every_round(matrix, monkeypatch):
    persist_calls, original_persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persist_calls.append(level) or original_persist(rdd, level),
    )
    settings = BoostingSettings(rounds=6, learning_rate=1.0, max_depth=1)
    boosters = [Booster.fit(matrix, "y", settings)]
    assert len(persist_calls) == 1
    monkeypatch.setattr(banding, "_LEVELS_LEFT_UNCACHED", 2)
    monkeypatch.setattr(banding, "_LONGEST_LINEAGE", 2)
    boosters.append(Booster.fit(matrix, "y", settings))
    assert len(persist_calls) == 1 + 3
    np.testing.assert_array_equal(
        *([tree.model.predict(X.T) for tree in booster.trees] for booster in boosters)
    )


@pytest.fixture
def stored(monkeypatch):
    """Record each DataFrame of binned rows that is checkpointed during the test."""
    checkpointed_dfs = []
    original_checkpoint = banding.checkpoint
    monkeypatch.setattr(
        banding,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    return checkpointed_dfs


def test_one_scan_per_level_when_histograms_exceed_result_size_limit(
    matrix, monkeypatch
):
    monkeypatch.setattr(banding, "_ROWS_OF_A_FULL_TASK", 200)
    params = growth.TreeParams(
        3,
        min_leaf_rows=20,
        min_leaf_share=0,
        feature_share=1,
        row_share=0.9,
        max_step=4,
        seed=1,
    )
    with banding.BinnedRows(
        matrix, "y", len(Y), banding.FeatureBins.fit(matrix, len(Y), 1), 0.0
    ) as rows:
        direct_trees = growth.grow_trees(rows, params, range(3))
        scans = []
        original_collect = rows.collect
        monkeypatch.setattr(growth, "_BYTES_OF_A_RESULT", 3200)
        monkeypatch.setattr(
            rows,
            "collect",
            lambda results: scans.append(results) or original_collect(results),
        )
        shuffled_trees = growth.grow_trees(rows, params, range(3))
    assert len(scans) == params.depth
    assert [tree.values.tolist() for tree in shuffled_trees] == [
        tree.values.tolist() for tree in direct_trees
    ]


def test_range_auc_stats_are_computed_without_merging_negatives():
    sorted_run = np.arange(10_000.0)
    records = [(7, (0, sorted_run, np.ones(len(sorted_run), np.int32)))] * 100 + [
        (7, (1, np.array([2.0, 9.5]), np.array([3, 1])))
    ]
    tracemalloc.start()
    try:
        stats, (_, peak_bytes) = (
            list(curves._compute_range_auc_stats(records)),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert (
        stats == [(7, 4, 1_000_000, 100 * (3 * 5 + 20))]
        and peak_bytes < 10 * sorted_run.nbytes
    )


def test_training_auc_curve_reuses_existing_checkpoint(matrix, stored):
    dataset = BoostingDataset.of(matrix, "y", 42)
    booster = Booster.fit_examples(
        dataset, BoostingSettings(rounds=2, learning_rate=1.0, max_depth=2)
    )
    curve = booster.auc_by_round_on(dataset.train)
    assert len(stored) == 1 and curve == booster.auc_by_round(matrix, "y")


def test_checkpoint_cleans_up_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    shuffled_df = spark.range(1000).repartition(3, "id")
    deadline = time.monotonic() + 10
    checkpointed_df = checkpoint(shuffled_df)
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before
    assert (
        sorted(checkpointed_df.collect())
        == sorted(shuffled_df.collect())
        == [(i,) for i in range(1000)]
    )


def test_scan_workers_freeze_gc_to_avoid_traversing_modules(matrix):
    with BoostingDataset.of(matrix, "y", 42).train as rows:
        gc_counts = rows.blocks.map(
            lambda _: (len(gc.get_objects()), gc.get_freeze_count())
        ).collect()
    assert all(tracked < frozen for tracked, frozen in gc_counts)


def test_histogram_bin_is_independent_of_rows_in_other_bins():
    bins = banding.FeatureBins([np.arange(8.0)] * 3, np.zeros(3, np.uint8))
    (block,) = banding._blocks(
        bins, 0.0, [(y, x.astype(np.uint8).tobytes(), 0) for x, y in zip(X[:500], Y)]
    )
    weights = np.random.default_rng(0).random((2, 500))
    rows_in_bin = np.flatnonzero(block.bands[0] == 4)
    full_sums, subset_sums = (
        growth._build_histogram(block, rows, weights, 27)[:, 4]
        for rows in (np.arange(500), rows_in_bin)
    )
    np.testing.assert_array_equal(full_sums, subset_sums)
