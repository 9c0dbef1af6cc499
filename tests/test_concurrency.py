from __future__ import annotations

import threading
import time

import pytest

from riskloom.concurrency import CONCURRENCY_SETTING, map_concurrently
from tests.support.frames import setting


def test_nested_calls_share_concurrency_limit_and_preserve_order(spark):
    active_threads, active_counts = set(), []

    def track_concurrency(item):
        active_threads.add(threading.get_ident())
        time.sleep(0.02)
        active_counts.append(len(active_threads))
        active_threads.remove(threading.get_ident())
        return item

    with setting(spark, CONCURRENCY_SETTING, "3"):
        results = map_concurrently(
            spark,
            lambda start: map_concurrently(spark, track_concurrency, range(start, 9)),
            range(6),
        )
    assert results == [list(range(start, 9)) for start in range(6)]
    assert 1 < max(active_counts) <= 3


def test_exception_propagates_and_releases_worker_threads(spark):
    with setting(spark, CONCURRENCY_SETTING, "2"):
        with pytest.raises(ZeroDivisionError):
            map_concurrently(spark, lambda x: 1 / x, [3, 2, 0, 1])
        barrier = threading.Barrier(2, timeout=30)
        assert sorted(map_concurrently(spark, lambda _: barrier.wait(), "ab")) == [0, 1]
