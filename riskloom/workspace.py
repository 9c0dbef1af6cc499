"""Scratch directories on shared storage for intermediate tables and default output locations."""

from __future__ import annotations

import itertools
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.filesystem import HadoopPath

Store = Callable[[DataFrame], DataFrame]

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a folder that goes when it ends.
    The folder also becomes the session's checkpoint directory if it has none.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="riskloom-")
        HadoopPath(spark, root).remove_at_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_shared_root(spark)}/riskloom/{purpose}-{uuid.uuid4().hex}"


def resolve_output_path(
    spark: SparkSession, output_path: str | None, purpose: str
) -> str:
    """Return `output_path` if given, otherwise a new scratch path on shared storage."""
    return (
        str(output_path).rstrip("/")
        if output_path
        else new_scratch_path(spark, purpose)
    )


@contextmanager
def mounted_folder(spark: SparkSession, purpose: str) -> Iterator[str | None]:
    """Yield the local path of a new scratch directory, or None if shared storage is not a mounted file system.

    The directory is deleted when the context exits.
    """
    scratch_path = HadoopPath(spark, new_scratch_path(spark, purpose))
    parsed_uri = urlparse(scratch_path.uri())
    if parsed_uri.scheme != "file":
        yield None
        return
    os.makedirs(local_path := unquote(parsed_uri.path))
    try:
        yield local_path
    finally:
        scratch_path.remove()


def cleanup_shuffle_files(frame: DataFrame) -> None:
    """Delete the shuffle files of a DataFrame that has just been computed."""
    frame.rdd.cleanShuffleDependencies()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint to shared storage, truncating lineage and deleting the shuffle files."""
    get_shared_root(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    cleanup_shuffle_files(frame)
    return checkpointed_df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each write in this context as soon as the write completes.

    Otherwise they remain until a later garbage collection, so a multi-step job needs enough disk space for the
    shuffle files of all its steps at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    frame.write.parquet(path)
    HadoopPath(spark, path).remove_at_exit()
    return spark.read.schema(frame.schema).parquet(path)


def materialise(frame: DataFrame, purpose: str) -> DataFrame:
    """Write `frame` to Parquet on shared storage and return a DataFrame that reads it back.

    Later passes benefit from column pruning, and losing an executor causes a re-read instead of recomputing
    the upstream joins. The table is private to this application and is deleted on exit.
    """
    return _write_and_reload(frame, new_scratch_path(frame.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materialises a job's intermediate DataFrames as tables that are deleted on context exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    table_ids = itertools.count()
    try:
        with releasing_shuffles(spark):
            yield lambda frame: _write_and_reload(
                frame, f"{scratch_dir}/{next(table_ids)}"
            )
    finally:
        HadoopPath(spark, scratch_dir).remove()
