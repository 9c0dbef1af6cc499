"""Directory listing and small-file I/O on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, with scheme and authority, so it resolves identically on every node."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file. Fails if it already exists."""
        self._create(self._path, content)

    def commit_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file, so an interruption leaves no partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        self._create(temp_path, text.encode())
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(f"Another writer has created {self.uri()}")

    def _create(self, path: JavaObject, content: bytes) -> None:
        stream = self._file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete a temporary directory created by this application."""
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark a temporary directory created by this application for deletion on exit."""
        self._file_system.deleteOnExit(self._path)
