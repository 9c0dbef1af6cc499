"""Check that histograms too large to merge on the driver are aggregated with a shuffle. All data is synthetic."""

from __future__ import annotations

from pyspark import RDD

from riskloom.learning import growth
from riskloom.learning.boosting import Booster, BoostingSettings, BoostingDataset
from tests.support.boosting import get_booster_state, make_labelled_matrix


def test_each_task_shuffles_one_record_per_reducer_regardless_of_node_count(
    spark, monkeypatch
):
    dataset = BoostingDataset.of(make_labelled_matrix(spark), "y", 42)
    settings = BoostingSettings(7, 0.01, 2, row_share=0.9)
    baseline = Booster.fit_examples(dataset, settings)
    record_counts = []
    original_partition_by = RDD.partitionBy
    monkeypatch.setattr(growth, "_TASKS_MERGED_DIRECTLY", 0)
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda rdd, *args: record_counts.append(rdd.count())
        or original_partition_by(rdd, *args),
    )
    assert get_booster_state(
        Booster.fit_examples(dataset, settings)
    ) == get_booster_state(baseline)
    assert record_counts == [dataset.train.tasks**2] * settings.depth
