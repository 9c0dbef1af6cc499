"""Streaming results must match batch results, regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import pytest
from riskloom.streaming.ingest import stream_csv_ingest
from riskloom.streaming.monitoring import stream_missing_profile
from riskloom.streaming.rollups import (
    stream_bureau_status_upsert,
    stream_installment_rollup,
)
from tests.support.comparing import assert_rows_equal
from tests.support.odd_tables import write_tables


def test_bureau_status_upsert_streams_csv_and_fails_on_unknown_status(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {"bureau": [{"sk_id_bureau": 1, "sk_id_curr": 9}]}, files=1
    )
    balance_dir = tmp_path / "in" / "bureau_balance.csv"
    header = "SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n"
    balance_dir.mkdir()
    assert_rows_equal(
        stream_bureau_status_upsert(spark, data_dir, str(tmp_path / "out")), []
    )
    (balance_dir / "first.csv").write_text(header + "1,-1,C\n1,-2,3\n2,-1,X\n")
    upserted_df = stream_bureau_status_upsert(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(upserted_df, [(1, 9, 1.5, 3, 2), (2, None, 0.0, 0, 1)])
    (balance_dir / "second.csv").write_text(header + "1,-3,7\n")
    with pytest.raises(Exception, match="status must be one of"):
        stream_bureau_status_upsert(spark, data_dir, str(tmp_path / "out"))
