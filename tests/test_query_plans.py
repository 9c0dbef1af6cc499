"""Check the physical plan properties that determine how the jobs scale to large tables."""

from __future__ import annotations

import re

import pytest

from riskloom.jobs import JOBS
from riskloom.plans.feature_table import build_feature_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_feature_table_shuffles_each_table_once_without_broadcasts(
    spark, small_dir, plan_of
):
    plan = plan_of(build_feature_table(spark, small_dir).frame)
    assert (
        re.findall(r"Exchange (\w+)\((\w+)", plan)
        == [("hashpartitioning", "sk_id_curr")] * 6
    )
    assert not re.search("Broadcast|Cartesian|Python|Window|SortAggregate", plan)


def test_history_is_partially_aggregated_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(JOBS["installment_features"](spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(sk_id_curr.*\n.*HashAggregate.*partial_", plan
    )


def test_row_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(JOBS["csv_first_rows"](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name",
    ["stratified_folds", "holdout_split", "application_features", "iqr_outlier_mask"],
)
def test_applying_fitted_transforms_needs_no_shuffle(spark, small_dir, plan_of, name):
    assert "Exchange" not in plan_of(JOBS[name](spark, small_dir))


def test_scans_prune_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(JOBS["history_depth"](spark, small_dir))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schemas) == 7 and all(
        re.fullmatch(r"(sk_id_\w+:bigint,?){1,2}", schema) for schema in read_schemas
    )
