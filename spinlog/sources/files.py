"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

REPLACED_MARKER = "_replaced"

# Some file systems let a rename overwrite an existing path. This lock prevents that race within one process only.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A path wrapper providing the file system operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def path_of(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that do not know Spark's default file system."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path, which may be a glob, matches any file or folder."""
        return bool(self._system.globStatus(self._location))

    def has(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self.path_of(name)))

    def size(self) -> int:
        return self._system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self._system.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )

    def glob(self, *patterns: str) -> list[str]:
        """Return the sorted relative paths that match the patterns, one pattern per path segment."""
        matches = (
            self._system.globStatus(self._hadoop_path(self.path_of("/".join(patterns))))
            or []
        )
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-len(patterns) :])
            for entry in matches
        )

    def depth(self) -> int:
        """Return the number of directory levels in the path, stopping at the first wildcard or at a file's parent."""
        segments = (
            self._system.makeQualified(self._location)
            .toUri()
            .getPath()
            .strip("/")
            .split("/")
        )
        if self._system.exists(self._location):
            return len(segments) - self._system.getFileStatus(self._location).isFile()
        return next(
            depth
            for depth, segment in enumerate(segments)
            if set(segment) & set("*?[{\\")
        )

    def date_in_name_order(self) -> None:
        """Set ascending modification times in name order, since a file stream reads the oldest files first."""
        for mtime_ms, name in enumerate(
            self.names(), start=time.time_ns() // 1_000_000
        ):
            self._system.setTimes(self._hadoop_path(self.path_of(name)), mtime_ms, -1)

    def temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = Folder(self.spark, self.path_of(f"{prefix}-{uuid.uuid4().hex}"))
        self._system.mkdirs(child._location)
        self._system.deleteOnExit(child._location)
        return child

    @contextmanager
    def passing_child(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named subfolder that is deleted when the ``with`` block exits."""
        child = Folder(self.spark, self.path_of(f"{prefix}-{uuid.uuid4().hex}"))
        self._system.mkdirs(child._location)
        try:
            yield child
        finally:
            self._system.delete(child._location, True)

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield an unused path to write to, which becomes the entry ``name`` once the ``with`` block succeeds.

        An existing entry stays readable until then, and is afterwards archived in the ``_replaced`` subfolder.
        """
        if not self.has(name):
            yield self.path_of(name)
            return
        with self.passing_child("_draft") as staging_dir:
            yield staging_dir.path_of(name)
            self._system.mkdirs(self._hadoop_path(self.path_of(REPLACED_MARKER)))
            self._rename(
                self.path_of(name),
                self.path_of(f"{REPLACED_MARKER}/{name}.{time.time_ns()}"),
            )
            self._rename(staging_dir.path_of(name), self.path_of(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self.path_of(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self.path_of(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(self._hadoop_path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(temp_path, self.path_of(name))

    def _rename(self, path: str, new_path: str) -> None:
        source = self._hadoop_path(path)
        target = self._hadoop_path(new_path)
        with _RENAME_LOCK:
            if self._system.exists(target) or not self._system.rename(source, target):
                raise FileExistsError(new_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    return Folder(spark, unquote(uri)).size()


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if an input path does not exist."""
    if not Folder(spark, path).exists():
        raise ValueError(f"no such input: {path}")
