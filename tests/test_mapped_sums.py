"""Check that file-backed histograms and growing trees in groups do not change the trees. All data is synthetic."""

from __future__ import annotations

import pickle
import threading
from pathlib import Path

import pytest

from riskloom.learning import banding, growth
from riskloom.learning.boosting import Booster, BoostingSettings, BoostingDataset
from riskloom.sources.filesystem import HadoopPath
from tests.support.boosting import get_booster_state, make_labelled_matrix

SETTINGS = BoostingSettings(
    rounds=20, learning_rate=0.01, max_depth=2, feature_share=0.7, row_share=0.9
)


@pytest.fixture(scope="module")
def examples(spark):
    return BoostingDataset.of(make_labelled_matrix(spark), "y", 42)


@pytest.fixture(scope="module")
def expected(examples):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(growth, "_TREES_OF_A_GROUP", SETTINGS.rounds)
        return get_booster_state(Booster.fit_examples(examples, SETTINGS))


@pytest.fixture
def results(expected, monkeypatch):
    """Record the task results of each scan, with size thresholds set to zero to force the large-dataset path."""
    recorded = []
    original_collect = banding.BinnedRows.collect

    def collect_and_record(rows, parts):
        recorded.extend(scan_results := original_collect(rows, parts))
        return scan_results

    monkeypatch.setattr(banding.BinnedRows, "collect", collect_and_record)
    monkeypatch.setattr(banding, "_ROWS_WORTH_MAPPING", 0)
    monkeypatch.setattr(growth, "_BYTES_WORTH_FILES", 0)
    return recorded


def test_large_histograms_are_passed_through_temporary_files(
    examples, expected, results
):
    assert get_booster_state(Booster.fit_examples(examples, SETTINGS)) == expected
    assert max(len(pickle.dumps(result)) for result in results) < 500
    assert not any(Path(file).parent.exists() for file in results)


def test_histograms_are_returned_as_task_results_when_shared_storage_is_not_mounted(
    examples, expected, results, monkeypatch
):
    monkeypatch.setattr(HadoopPath, "uri", lambda _: "hdfs://made-up-host/shared")
    assert get_booster_state(Booster.fit_examples(examples, SETTINGS)) == expected
    assert not any(isinstance(result, str) for result in results)


def test_tree_groups_in_large_batch_are_scanned_concurrently(
    examples, expected, monkeypatch
):
    barrier = threading.Barrier(2, timeout=30)
    original_measure = growth._measure

    def measure_with_barrier(rows, rules, nodes):
        if nodes and nodes[0].path:
            barrier.wait()
        original_measure(rows, rules, nodes)

    monkeypatch.setattr(growth, "_measure", measure_with_barrier)
    assert get_booster_state(Booster.fit_examples(examples, SETTINGS)) == expected
