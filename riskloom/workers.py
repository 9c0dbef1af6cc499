"""Utilities for shipping the library to executors and reducing per-task overhead in Python workers."""

from __future__ import annotations

import gc
import io
import threading
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from riskloom.sources.filesystem import HadoopPath
from riskloom.workspace import new_scratch_path

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, even if it is not installed on them."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(files("riskloom"), "riskloom"):
                archive.writestr(name, source)
        archive_path = HadoopPath(spark, f"{new_scratch_path(spark, 'library')}.zip")
        archive_path.write_bytes(buffer.getvalue())
        archive_path.remove_at_exit()
        sc.addPyFile(archive_path.uri())
        _shipped_app_ids.add(sc.applicationId)


@cache
def keep_loaded_modules() -> None:
    """Exclude everything the Python worker has loaded so far from garbage collection.

    Call this from within a task; it runs once per worker. Workers run a full collection after every task, and
    traversing NumPy, pandas and PyArrow objects costs more than a short scan. Objects created later are collected
    as usual.
    """
    gc.collect()
    gc.freeze()
