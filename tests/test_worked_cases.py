"""Test jobs on small inputs against hand-computed results."""

from __future__ import annotations

import math

import pytest

from riskloom.jobs import JOBS
from riskloom.sources.outputs import get_published_path
from riskloom.sources.schemas import TABLE_SCHEMAS, MISSING_DATE_SENTINEL
from tests.support.comparing import assert_rows_equal
from tests.support.odd_tables import write_tables


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


APPLICATION_COLUMNS = "sk_id_curr amt_credit amt_annuity ext_source_1 ext_source_2 ext_source_3 cnt_children occupation"
TABLES = dict.fromkeys(TABLE_SCHEMAS, []) | {
    "application_train": rows(
        f"target {APPLICATION_COLUMNS}",
        (0, 1, 100.0, 10.0, 0.2, 0.8, 0.5, 0, "cook"),
        (1, 2, 300.0, 0.0, None, 0.2, None, 0, None),
        (1, 3, 300.0, None, 0.1, 0.2, 0.3, 3, "nan"),
    ),
    "application_test": rows(
        APPLICATION_COLUMNS, (4, 500.0, 100.0, None, 0.8, None, 1, "pilot")
    ),
    "bureau": rows(
        "sk_id_bureau sk_id_curr credit_active amt_credit_sum",
        (10, 1, "Active", 50.0),
        (11, 1, "Active", 150.0),
        (12, 1, "active", 900.0),
        (13, 2, "Closed", None),
    ),
    "bureau_balance": rows(
        "sk_id_bureau months_balance status",
        (10, -1, "2"),
        (10, -2, "3"),
        (11, -1, "C"),
    ),
    "previous_application": rows(
        "sk_id_prev sk_id_curr name_contract_status amt_application amt_credit days_first_due",
        (20, 1, "Approved", 10.0, 9.0, -30.0),
        (21, 1, "Approved", 60.0, 19.0, float(MISSING_DATE_SENTINEL)),
        (22, 2, "Refused", 5.0, -1.0, -10.0),
    ),
    "installments_payments": rows(
        "sk_id_prev sk_id_curr instalment_no days_instalment days_entry_payment amt_instalment amt_payment",
        (20, 1, 1, -30.0, -25.0, 99.0, 50.0),
        (20, 1, 2, -10.0, -12.0, -1.0, 10.0),
        (20, 1, 3, -5.0, None, 9.0, None),
    ),
}

# Expected values of selected features for applicants 1 to 4, keyed by job.
EXPECTED_FEATURES = {
    "previous_application_features": {
        "prev_app_sk_id_prev": [2, 1, None, None],
        "prev_app_days_first_due_max": [-30, -10, None, None],
        "prev_app_app_credit_perc_sum": [4, 0, None, None],
        "approved_app_credit_perc_var": [2, None, None, None],
        "refused_amt_application_min": [None, 5, None, None],
    },
    "exploratory_application_features": {
        "new_credit_to_annuity_ratio": [10, None, None, 5],
        "new_sources_prod": [0.08, None, 0.006, None],
        "new_ext_sources_mean": [0.5, 0.2, 0.2, 0.8],
        "new_scores_std": [0.3, 0.2, 0.1, 0.2],
        "occupation_nan": [0, 1, 1, 0],
    },
    "exploratory_history_features": {
        "bureau_status_mean": [2.5, None, None, None],
        "bureau_status_sum": [5, 0, None, None],
        "prev_app_amt_credit_std": [math.sqrt(50), None, None, None],
        "install_sk_id_prev": [3, None, None, None],
    },
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES, files=1)


def get_approx_feature_values(long_df, feature_names):
    values_by_key = {
        (row["feature"], row["sk_id_curr"]): row["value"] for row in long_df.collect()
    }
    return {
        name: pytest.approx(
            [values_by_key[name, applicant_id] for applicant_id in (1, 2, 3, 4)]
        )
        for name in feature_names
    }


@pytest.mark.parametrize("job", EXPECTED_FEATURES)
def test_features_match_expected_values(spark, data_dir, job):
    assert (
        get_approx_feature_values(JOBS[job](spark, data_dir), EXPECTED_FEATURES[job])
        == EXPECTED_FEATURES[job]
    )


def test_segment_rollups_are_case_sensitive_and_null_for_empty_segments(
    spark, data_dir
):
    bureau_df = JOBS["bureau_segment_rollup"](spark, data_dir)
    columns = "sk_id_curr", "active_amt_credit_sum_mean", "closed_amt_credit_sum_sum"
    assert_rows_equal(bureau_df.select(*columns), [(1, 100.0, None), (2, None, 0.0)])
    previous_df = JOBS["previous_segment_rollup"](spark, data_dir)
    columns = "sk_id_curr", "approved_amt_credit_max", "refused_amt_credit_max"
    assert_rows_equal(previous_df.select(*columns), [(1, 19.0, None), (2, None, -1.0)])


def test_payment_lateness(spark, data_dir):
    expected = [
        (1, 0.5, 49.0, 5.0, 0.0),
        (2, None, -11.0, 0.0, 2.0),
        (3, None, None, 0.0, 0.0),
    ]
    assert_rows_equal(
        JOBS["payment_lateness"](spark, data_dir).drop("sk_id_prev", "sk_id_curr"),
        expected,
    )


def test_extreme_correlations(spark, data_dir):
    highest_df = (
        JOBS["extreme_correlations"](spark, data_dir, columns=2)
        .where("side = 'highest'")
        .drop("side")
    )
    assert_rows_equal(highest_df, [(1, "amt_credit", 1.0), (2, "target", 1.0)])


def test_assembled_features_are_imputed_and_standardised_with_training_statistics(
    spark, data_dir
):
    assembled_df = JOBS["assemble_features"](spark, data_dir).orderBy("sk_id_curr")
    feature_idx = assembled_df.schema["features"].metadata["names"].index("amt_annuity")
    expected = [(value - 5) / math.sqrt(50 / 3) for value in (10, 0, 5, 100)]
    assert [
        row["features"][feature_idx] for row in assembled_df.collect()
    ] == pytest.approx(expected)


def test_bureau_delivery_refresh_upserts_loans_idempotently(spark, data_dir, tmp_path):
    def run_refresh(delivery_name, loans_by_file):
        (tmp_path / delivery_name).mkdir(exist_ok=True)
        for file_name, loans in loans_by_file.items():
            columns = TABLE_SCHEMAS["bureau"]
            records = rows(
                "sk_id_bureau sk_id_curr credit_active amt_credit_sum", *loans
            )
            lines = [
                columns,
                *(
                    [str(record.get(column, "NA")) for column in columns]
                    for record in records
                ),
            ]
            (tmp_path / delivery_name / file_name).write_text(
                "\n".join(map(",".join, lines))
            )
        long_df = JOBS["bureau_delivery_refresh"](
            spark, data_dir, str(tmp_path / "out"), str(tmp_path / delivery_name)
        )
        assert long_df.where("feature LIKE '%NULL%'").isEmpty()
        return long_df.where("feature = 'active_amt_credit_sum_sum'").select(
            "sk_id_curr", "value", "delivered_loans"
        )

    # The malformed amount is synthetic.
    first_delivery = {
        "a.csv": [(10, 1, "Active", 1), (14, 3, "NULL", 2), (10, 1, "Active", 3)],
        "b.csv": [(10, 1, "Active", 4), (10, 1, "Active", "lots")],
    }
    for _ in range(2):
        assert_rows_equal(
            run_refresh("first", first_delivery),
            [(1, 154.0, 1), (2, None, 0), (3, None, 1), (4, None, 0)],
        )
    rejected_df = spark.read.parquet(
        get_published_path(spark, str(tmp_path / "out" / "rejected"))
    )
    assert_rows_equal(rejected_df.drop("line_text"), [("b.csv", 3, "bad_number")])
    updated_df = run_refresh("second", {"a.csv": [(11, 4, "Active", 7)]})
    assert_rows_equal(
        updated_df, [(1, 4.0, 1), (2, None, 0), (3, None, 1), (4, 7.0, 1)]
    )
