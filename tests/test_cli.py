from __future__ import annotations

from datetime import date

import pytest

from riskloom.cli import build_parser, main
from riskloom.jobs import JOBS
from riskloom.plans.exploration import REPORT_SECTIONS
from riskloom.sources.outputs import get_published_path
from riskloom.statements import load_statement
from tests.support.comparing import assert_matches_sql


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_result_is_printed_or_published(spark, small_dir, tmp_path, capsys):
    main(
        [
            "stream_missing_profile",
            small_dir,
            "--output-dir",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert "sk_id_prev" in capsys.readouterr().out
    main(
        [
            "application_preview",
            small_dir,
            "--rows",
            "2",
            "--result",
            str(tmp_path / "preview"),
        ]
    )
    assert (
        spark.read.parquet(get_published_path(spark, str(tmp_path / "preview"))).count()
        == 4
    )


def test_report_rerun_overwrites_sections(spark, small_dir, odd_dir, tmp_path):
    for data_dir in (small_dir, odd_dir):
        main(["exploration_report", data_dir, "--output-dir", str(tmp_path)])
    for section in REPORT_SECTIONS:
        assert_matches_sql(
            spark.read.parquet(get_published_path(spark, str(tmp_path / section))),
            odd_dir,
            load_statement(section),
        )
