"""Submit independent Spark jobs concurrently, so that short jobs do not leave executors idle."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Lower this setting if the folds of a very large matrix do not all fit in cluster memory at once.
CONCURRENCY_SETTING = "spark.riskloom.concurrentJobs"
_DEFAULT_CONCURRENCY = "10"


@cache
def _get_worker_semaphore(limit: int) -> threading.Semaphore:
    return threading.Semaphore(limit - 1)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_concurrency: float = math.inf,
) -> list[Result]:
    """Apply `func` to up to `max_concurrency` items at a time and return the results in input order.

    The calling thread processes items alongside as many worker threads as the process-wide limit still allows,
    so nested calls neither exceed the limit nor deadlock. Each worker inherits its own copy of the caller's
    job group, tags and scheduler pool. No new items are started after a failure.
    """
    semaphore = _get_worker_semaphore(
        int(spark.conf.get(CONCURRENCY_SETTING, _DEFAULT_CONCURRENCY))
    )
    pending = list(enumerate(items))[::-1]
    lock = threading.Lock()
    results: list = [None] * len(pending)

    def pop_next_item() -> tuple[int, Item] | None:
        with lock:
            return pending.pop() if pending else None

    def drain_queue() -> None:
        try:
            for index, item in iter(pop_next_item, None):
                results[index] = func(item)
        finally:
            with lock:
                pending.clear()

    with ThreadPoolExecutor(max(len(results), 1)) as pool:
        futures = []
        while len(futures) < min(
            len(results), max_concurrency
        ) - 1 and semaphore.acquire(blocking=False):
            futures.append(pool.submit(inheritable_thread_target(spark)(drain_queue)))
            futures[-1].add_done_callback(lambda _: semaphore.release())
        drain_queue()
        for future in futures:
            future.result()
    return results


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
