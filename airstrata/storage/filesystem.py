"""Lightweight metadata operations on any file system that Spark is configured to access."""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to ``directory``."""
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString() for status in self._matches(directory, pattern)
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def any_match(self, directory: str, pattern: str) -> bool:
        """Return whether any path under ``directory`` matches ``pattern``."""
        return len(self._matches(directory, pattern)) > 0

    def usage(self, directory: str) -> tuple[int, int]:
        """Return the number of data files in ``directory`` and its total size in bytes."""
        total_bytes = self._fs.getContentSummary(self._path(directory)).getLength()
        return len(self._matches(directory, "part-*")), total_bytes

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path))
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. Raises ``FileExistsError`` if ``target`` already exists."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def create_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))

    def _matches(self, directory: str, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(self._path(f"{escape_glob(directory)}/{pattern}")) or []
        )
