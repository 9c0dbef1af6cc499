"""Tests that empty inputs produce empty or zero results instead of errors."""

from __future__ import annotations

import pytest

from riskloom.jobs import JOBS
from riskloom.sources.schemas import TABLE_SCHEMAS
from riskloom.statements import load_statement
from tests.support.comparing import assert_matches_sql
from tests.support.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, []), files=1
    )


def test_application_features_are_preserved_when_history_tables_are_empty(
    spark, tmp_path
):
    tables = {
        name: rows if name.startswith("application") else []
        for name, rows in make_edge_case_tables().items()
    }
    data_dir = write_tables(tmp_path, tables, files=1)
    assert_matches_sql(
        JOBS["model_matrix"](spark, data_dir), data_dir, load_statement("model_matrix")
    )
