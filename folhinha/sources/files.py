"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system that contains ``path``. It never deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, path: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(path)) if self.exists(path) else ()
        )
        return sorted(status.getPath().getName() for status in statuses)

    def create_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        target: JavaObject = self._path(destination)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path(source), target
        ):
            raise OSError(f"could not move {source} to {destination}")

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small UTF-8 file, or None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
