"""I/O for binary files written directly by Spark tasks, and the manifest of committed files.

Each task attempt writes to unique file names. Only attempts that Spark accepts report their files to the
manifest, so orphaned output from failed or speculative attempts is never read.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.tasks import prepare_workers
from riskloom.sources.filesystem import HadoopPath

MANIFEST_FILENAME = "_manifest.json"


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    has_scheme = re.match(r"[a-z][a-z0-9+.-]*:/", path)
    return fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", path) if has_scheme else os.path.abspath(path)
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a local, HDFS or object-store file for random access."""
    file_system, fs_path = _resolve_path(path)
    return file_system.open_input_file(fs_path)


def create_task_file(
    directory: str, file_index: int, suffix: str
) -> tuple[str, pa.NativeFile]:
    """Create an output file for the current task attempt and return its name and stream.

    File names sort by partition id, then by `file_index`.
    """
    task_context = TaskContext.get()
    name = f"part-{task_context.partitionId():07d}-{file_index:05d}-{task_context.taskAttemptId()}{suffix}"
    file_system, fs_path = _resolve_path(directory)
    file_system.create_dir(fs_path)
    return name, file_system.open_output_stream(
        f"{fs_path}/{name}", compression=None, buffer_size=1 << 20
    )


def write_manifest(spark: SparkSession, directory: str, content: dict) -> None:
    HadoopPath(spark, f"{directory}/{MANIFEST_FILENAME}").write_text(
        json.dumps(content, indent=1)
    )


def read_manifest(spark: SparkSession, directory: str) -> dict:
    return json.loads(HadoopPath(spark, f"{directory}/{MANIFEST_FILENAME}").read_text())


def read_files(
    spark: SparkSession,
    entries: Sequence[tuple],
    read_fn: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Build a DataFrame from the batches yielded by `read_fn(*entry)`, using one task per entry."""
    prepare_workers(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry_index in batch["id"].to_pylist():
                yield from read_fn(*entries[entry_index])

    return spark.range(len(entries), numPartitions=max(len(entries), 1)).mapInArrow(
        read_partition, schema
    )
