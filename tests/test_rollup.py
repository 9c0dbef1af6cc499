from __future__ import annotations

import random
import statistics

import pytest

from riskloom.operators.mergeable import MergeableRollup
from riskloom.operators.reshape import create_small_dataframe
from riskloom.operators.rollup import (
    Segment,
    aggregate_by,
    build_numeric_aggregates,
    roll_up,
)
from riskloom.plans.bureau import bureau_loan_status, bureau_status_by_applicant
from riskloom.plans.feature_table import bureau_features
from riskloom.plans.incremental import incremental_card_rollup, upsert_card_rollup
from riskloom.plans.variants import Variant
from riskloom.statements import load_statement
from tests.support.comparing import assert_rows_equal, table_to_rows, run_sql
from tests.support.odd_tables import make_rows, write_tables

STANDARD = ("sum", "mean", "max", "var")


def collect_features_by_parent(features):
    return {
        row["parent"]: dict(zip(features.names, row["features"]))
        for row in features.frame.collect()
    }


def test_aggregates_skip_null_values_and_null_keys(spark):
    rows = [(1, 1.0), (1, 3.0), (1, None), (2, 5.0), (3, None), (None, 9.0)]
    child_df = create_small_dataframe(spark, rows, "parent int, x double")
    actual_df = aggregate_by(
        child_df, "parent", build_numeric_aggregates({"x": STANDARD})
    )
    assert_rows_equal(
        actual_df,
        [(1, 4.0, 2.0, 3.0, 2.0), (2, 5.0, 5.0, 5.0, None), (3, 0.0, None, None, None)],
    )


def test_constant_values_have_exactly_zero_variance_across_partitions(spark):
    child_df = spark.range(0, 49 * 40, numPartitions=7).selectExpr(
        "int(sqrt(id)) AS parent", "49999.1D AS x"
    )
    variance_df = aggregate_by(
        child_df, "parent", build_numeric_aggregates({"x": ["var", "std"]})
    ).drop("parent")
    assert set(variance_df.collect()) == {(0.0, 0.0), (None, None)}


def test_rollup_includes_numeric_categorical_count_and_segment_features(spark):
    rows = [
        (1, 7, "on", 2.0, None),
        (1, 7, "off", 4.0, 1.0),
        (1, None, None, 6.0, None),
        (2, None, "On", 1.0, None),
    ]
    child_df = create_small_dataframe(
        spark, rows, "parent int, child int, state string, x double, rare double"
    )
    segment = Segment("on", "state", "on", {"rare": ("sum", "max")})
    actual = collect_features_by_parent(
        roll_up(child_df, "parent", "child", "p", segments=[segment])
    )
    assert not any(name.startswith("p_rare") for name in actual[1])
    feature_names = [
        "p_x_var",
        "p_state_MISSING_sum",
        "p_state_on_mean",
        "p_child",
        "on_rare_sum",
        "on_rare_max",
    ]
    assert [actual[1][name] for name in feature_names] == [4, 1, 1 / 3, 2, 0, None]
    assert [actual[2][name] for name in feature_names] == [None, 0, 0, 0, None, None]


def test_label_encoded_sum_and_stddev_match_encoded_values(spark):
    flags = ["Y", None, None, "Y", "Y", "Y", None]
    child_df = create_small_dataframe(
        spark, [(1, 1, flag) for flag in flags], "parent int, child int, flag string"
    )
    actual = collect_features_by_parent(
        roll_up(child_df, "parent", "child", "p", Variant.EXPLORATORY.style)
    )[1]
    codes = [0 if flag else -1 for flag in flags]
    assert [actual["p_flag_sum"], actual["p_flag_std"]] == pytest.approx(
        [sum(codes), statistics.stdev(codes)]
    )


def write_bureau_tables(directory, statuses_by_loan):
    rng = random.Random(0)
    balance_rows = [
        {"sk_id_bureau": loan_id, "status": status}
        for loan_id, statuses in statuses_by_loan.items()
        for status in statuses
    ]
    tables = {
        "application_train": [{"sk_id_curr": 1, "target": 0}],
        "application_test": [],
        "bureau": [{"sk_id_bureau": loan_id, "sk_id_curr": 1} for loan_id in (1, 2, 3)],
        "bureau_balance": balance_rows,
    }
    return write_tables(
        directory,
        {name: make_rows(rng, name, rows) for name, rows in tables.items()},
        files=1,
    )


def test_loans_are_weighted_equally_regardless_of_history_length(spark, tmp_path):
    row = bureau_status_by_applicant(
        spark, write_bureau_tables(tmp_path, {1: "CX0", 2: "4", 9: "5"})
    ).first()
    assert (row["loan_count"], row["reported_loans"], row["status_mean_mean"]) == (
        3,
        2,
        2.0,
    )


@pytest.mark.parametrize(
    "job", [bureau_loan_status, bureau_status_by_applicant, bureau_features]
)
def test_unknown_status_fails_job(spark, tmp_path, job):
    with pytest.raises(Exception, match="status must be one of"):
        job(spark, write_bureau_tables(tmp_path, {1: "06"})).collect()


def test_merge_is_numerically_stable_for_large_values_with_low_variance(spark):
    rollup = MergeableRollup("k", "child", "n", ("x",))
    amounts = [1e9 + step / 8 for step in range(9)]

    def build_state(values):
        return rollup.state_of(
            create_small_dataframe(
                spark, [(1, 1, x) for x in values], "k int, child int, x double"
            )
        )

    merged = (
        rollup.merge(build_state(amounts[:4]), build_state(amounts[4:]))
        .selectExpr(*rollup.statistics())
        .first()
    )
    assert merged["x_var"] == pytest.approx(statistics.variance(amounts), abs=1e-6)


def test_card_rollup_upsert_is_idempotent_per_batch(spark, tmp_path):
    def upsert_batch(batch_id, balances):
        schema = "sk_id_curr long, sk_id_prev long, amt_balance double, amt_drawn double, amt_repaid double,"
        rows = [
            (applicant_id, 1, balance, None, None, 0)
            for applicant_id, balance in balances
        ]
        rollup_df = upsert_card_rollup(
            create_small_dataframe(spark, rows, schema + "overdue_day_count int"),
            batch_id,
            str(tmp_path),
        )
        return rollup_df.select(
            "sk_id_curr",
            "change",
            "snapshot_count",
            "amt_balance_mean",
            "amt_balance_var",
        )

    upsert_batch("january", [(1, 1.0), (2, None), (3, 7.0)])
    expected = [
        (1, "updated", 2, 2.0, 2.0),
        (2, "updated", 2, 5.0, None),
        (3, "unchanged", 1, 7.0, None),
        (4, "inserted", 1, None, None),
    ]
    for _ in range(2):
        assert_rows_equal(
            upsert_batch("february", [(1, 3.0), (2, 5.0), (4, None), (None, 1.0)]),
            expected,
        )
    assert_rows_equal(
        upsert_batch("march", [(1, 5.0)]).where("change != 'unchanged'"),
        [(1, "updated", 3, 3.0, 4.0)],
    )


def test_incremental_monthly_rollup_matches_full_recompute(spark, tmp_path):
    rng = random.Random(1)
    table_name = "credit_card_balance"
    output_dir = str(tmp_path / "out")
    monthly_rows = [
        make_rows(
            rng, table_name, [{"sk_id_curr": rng.randrange(9)} for _ in range(20)]
        )
        for _ in range(4)
    ]

    def write_snapshot(month):
        rows = [
            row | {"months_balance": row_month - month - 1}
            for row_month in range(month + 1)
            for row in monthly_rows[row_month]
        ]
        return write_tables(tmp_path / f"in-{month}", {table_name: rows})

    for month, batch_id in (
        (1, ""),
        (2, "march"),
        (3, ""),
        (3, ""),
        (2, "march"),
        (1, ""),
    ):
        rollup_df = incremental_card_rollup(
            spark, write_snapshot(month), output_dir, batch_id
        )
    expected = run_sql(
        write_snapshot(3), load_statement("incremental_card_rollup")
    ).drop_columns("change")
    assert_rows_equal(rollup_df.drop("change"), table_to_rows(expected))
    with pytest.raises(ValueError, match="march is already stored, with other rows"):
        incremental_card_rollup(spark, write_snapshot(3), output_dir, "march")


@pytest.mark.parametrize("heavy", [0, 12_000])
def test_wide_rollup_repartitions_small_groups_and_salts_skewed_keys(
    spark, capsys, heavy
):
    ids_df = spark.range(6000 + heavy)
    child_df = ids_df.selectExpr(
        "if(id < 6000, id % 3000, -1) AS parent", "id", "1 AS x", "'a' AS kind"
    )
    features = roll_up(
        child_df,
        "parent",
        "id",
        "p",
        segments=[Segment("own", "kind", "a", {"x": ["sum"]})],
    )
    features.frame.explain()
    _, input_plan = capsys.readouterr().out.rsplit("HashAggregate", 1)
    assert "Exchange hashpartitioning(parent" in input_plan and (
        "xxhash64" in input_plan
    ) == bool(heavy)
    sums = {
        parent: values[features.names.index("own_x_sum")]
        for parent, values in features.frame.collect()
    }
    assert sums == dict.fromkeys(range(3000), 2) | ({-1: heavy} if heavy else {})
