"""A thin wrapper around the Hadoop FileSystem API, supporting any URI that Spark can write to."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

# Paths created by this process. The library never deletes any other path.
_made_in_this_run: set[str] = set()


class StorageUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    size: int


class FileSystem:
    """The file system containing ``location``; ``root`` is that location's fully qualified URI."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._fs.makeQualified(self._path(location)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        # Fetch the paths as a single string: one Py4J call per path would cost far more than the listing itself.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path(folder))
        )
        joined_paths = (
            getattr(self._jvm, "scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def usage(self, folder: str) -> StorageUsage:
        """Return a directory's recursive file count and size in bytes; both are 0 if it does not exist."""
        if not self.exists(folder):
            return StorageUsage(0, 0)
        summary = self._fs.getContentSummary(self._path(folder))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def read_text(self, file: str) -> str:
        stream = self._fs.open(self._path(file))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, file: str, text: str) -> bool:
        """Create a small text file atomically. If it already exists, leave it unchanged and return False."""
        temp_path = self.claim(f"{file}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = self.move(temp_path, file)
        self.discard(temp_path)
        if created:
            self.claim(file)
        return created

    def touch(self, file: str) -> None:
        """Create an empty file that persists after this process exits."""
        self._fs.createNewFile(self._path(file))

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> bool:
        """Rename a path without overwriting an existing target."""
        return not self.exists(target) and self._fs.rename(
            self._path(source), self._path(target)
        )

    @staticmethod
    def claim(path: str) -> str:
        """Register a path as created by this process, allowing ``discard`` to delete it."""
        _made_in_this_run.add(path)
        return path

    @staticmethod
    def is_own(path: str) -> bool:
        """Return whether this process created the path."""
        return path in _made_in_this_run

    def discard(self, path: str) -> bool:
        """Delete a path if this process created it, and return whether it was deleted."""
        if not self.is_own(path):
            return False
        _made_in_this_run.remove(path)
        return self._fs.delete(self._path(path), True)
