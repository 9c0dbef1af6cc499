from __future__ import annotations

import os

import pytest

from riskloom.session import build_session
from tests.support.odd_tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.support.comparing")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "riskloom-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())
