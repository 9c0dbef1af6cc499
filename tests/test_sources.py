from __future__ import annotations

import csv
import os
from datetime import date
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskloom.operators.reshape import create_small_dataframe
from riskloom.plans.feature_table import applicant_feature_table
from riskloom.sources.csv_files import (
    MISSING_IN_TEXT_SETTING,
    read_csv,
    read_exported_csv,
)
from riskloom.sources.csv_lines import read_lines
from riskloom.sources.filesystem import HadoopPath
from riskloom.sources.inputs import read_table
from riskloom.sources.outputs import (
    add_date_suffix,
    publish,
    publish_features,
    get_published_path,
    read_features,
)
from riskloom.sources.schemas import TABLE_SCHEMAS, LENDING_TABLES
from riskloom.statements import load_statement
from riskloom.workspace import materialise, scratch_tables, get_shared_root
from tests.support.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    table_to_rows,
    run_sql,
)
from tests.support.frames import make_feature_frame, setting, collect_features
from tests.support.odd_tables import EDGE_CASE_LEVELS

KEY_VALUE_SCHEMA = "k int, v string"


def inject_failure(df):
    return df.where(F.assert_true(F.rand() > 1, "stopped on purpose").isNull())


def test_csv_round_trip_preserves_edge_case_strings_and_numbers(spark, tmp_path):
    rows = [
        (2**62 + n, text, 1 / (n + 3) * 10.0 ** (n - 12))
        for n, text in enumerate(EDGE_CASE_LEVELS)
    ]
    rows.append((None, None, None))
    path = publish(
        create_small_dataframe(spark, rows, "id bigint, text string, x double"),
        str(tmp_path),
        "csv",
    )
    actual = read_csv(
        spark, path, {"id": "bigint", "text": "string", "x": "double"}
    ).collect()
    assert set(actual) == {(key, text or None, x) for key, text, x in rows}


def test_csv_round_trip_preserves_special_character_combinations(spark, tmp_path):
    alphabet = [
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "\\",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "a",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    df = create_small_dataframe(
        spark,
        [(n, text, text) for n, text in enumerate(texts)],
        "id int, middle string, last string",
    )
    actual_df = read_exported_csv(spark, publish(df, str(tmp_path), "csv"), df.schema)
    assert set(df.collect()) - set(
        actual_df.collect()
    ) == set() and actual_df.count() == len(texts)


def test_csv_input_allows_uppercase_headers_and_extra_columns(spark, tmp_path):
    (tmp_path / "POS_CASH_balance.csv").write_text(
        "SK_ID_CURR,MONTHS_BALANCE,CNT_TERM,VISITS,RATE,BRANCH\n1,-3.0,NA,5,1,7\n2,,12,NULL,2.5,north\n"
    )
    df = read_table(spark, str(tmp_path), "pos_cash_balance")
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "int",
        "double",
        "bigint",
        "double",
        "string",
    ]
    assert df.columns[:2] == ["sk_id_curr", "months_balance"]
    assert_rows_equal(
        df, [(1, -3, None, 5, 1.0, "7"), (2, None, 12.0, None, 2.5, "north")]
    )


def test_large_csv_is_split_into_partitions_unless_it_has_multiline_fields(
    spark, tmp_path
):
    rows = [(i, 'open, "late"') for i in range(20_000)]
    for last_row, expect_split in (((0, "one line"), True), ((0, "two\nlines"), False)):
        with open(
            tmp_path / "pos_cash_balance.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([("sk_id_curr", "loan_state"), *rows, last_row])
        with setting(spark, "spark.sql.files.maxPartitionBytes", "100000"):
            df = read_table(spark, str(tmp_path), "pos_cash_balance")
            assert (
                df.select(F.spark_partition_id()).distinct().count() > 3
            ) == expect_split
            assert sorted(map(tuple, df.collect())) == sorted([*rows, last_row])


def test_null_markers_in_string_columns_become_null_only_when_configured(
    spark, tmp_path
):
    (tmp_path / "pos_cash_balance.csv").write_text(
        "sk_id_curr,loan_state\n1,NA\n2,NULL\n3,Na\n"
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), "pos_cash_balance"),
        [(1, "NA"), (2, "NULL"), (3, "Na")],
    )
    with setting(spark, MISSING_IN_TEXT_SETTING, "true"):
        assert_rows_equal(
            read_table(spark, str(tmp_path), "pos_cash_balance"),
            [(1, None), (2, None), (3, "Na")],
        )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {"a.csv": ["x" * (i % 9) for i in range(3000)], "b.csv": ["only"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        lines_df = read_lines(spark, str(tmp_path))
    assert_rows_equal(
        lines_df,
        [
            (name, *numbered)
            for name, lines in files.items()
            for numbered in enumerate(lines, 1)
        ],
    )


def test_malformed_number_in_input_raises(spark, tmp_path):
    # The malformed record is synthetic.
    (tmp_path / "bureau_balance.csv").write_text(
        "sk_id_bureau,months_balance,status\n1,soon,C\n"
    )
    with pytest.raises(Exception, match="months_balance is not a valid int: soon"):
        read_table(spark, str(tmp_path), "bureau_balance").collect()


def test_csv_and_parquet_inputs_produce_same_feature_table(spark, small_dir, tmp_path):
    for table in LENDING_TABLES:
        with open(tmp_path / f"{table}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [
                    TABLE_SCHEMAS[table],
                    *table_to_rows(run_sql(small_dir, f"FROM {table}")),
                ]
            )
    assert_matches_sql(
        applicant_feature_table(spark, str(tmp_path)),
        small_dir,
        load_statement("applicant_feature_table"),
    )


def test_error_names_missing_input_directory_or_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="input folder .*absent does not exist"):
        read_table(spark, str(tmp_path / "absent"), "bureau")
    with pytest.raises(
        FileNotFoundError, match="neither bureau.parquet nor bureau.csv"
    ):
        read_table(spark, str(tmp_path), "bureau")


def test_failed_publish_keeps_previous_version_and_rerun_supersedes_it(spark, tmp_path):
    output_dir = str(tmp_path / add_date_suffix("scores", date(2024, 3, 9)))
    with pytest.raises(FileNotFoundError, match="scores_20240309"):
        get_published_path(spark, output_dir)
    first_version_path = publish(spark.range(3), output_dir)
    with pytest.raises(Exception, match="stopped on purpose"):
        publish(inject_failure(spark.range(9)), output_dir)
    assert get_published_path(spark, output_dir) == first_version_path
    publish(spark.range(5), output_dir)
    assert spark.read.parquet(get_published_path(spark, output_dir)).count() == 5
    assert spark.read.parquet(first_version_path).count() == 3


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_feature_table_round_trip_preserves_names_values_and_nulls(
    spark, tmp_path, file_format
):
    values = {
        f"kind_{level}": [n / 7, None] for n, level in enumerate(EDGE_CASE_LEVELS)
    }
    publish_features(make_feature_frame(spark, values), str(tmp_path), file_format)
    assert collect_features(read_features(spark, str(tmp_path))) == values


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark, "numbers") as write_scratch:
        path = HadoopPath(spark, write_scratch(spark.range(4)).inputFiles()[0])
        assert path.exists()
    assert not path.exists()


def test_intermediate_tables_are_written_under_shared_root(spark):
    root = os.path.basename(get_shared_root(spark))
    assert all(
        f"/{root}/riskloom/" in file
        for file in materialise(spark.range(4), "numbers").inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=yarn_context, conf={}))
