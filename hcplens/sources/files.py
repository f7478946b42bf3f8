"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStats(NamedTuple):
    """File count and total size in bytes."""

    files: int
    size: int


class HadoopFileSystem:
    """Hadoop FileSystem wrapper for listing paths and creating marker files. Never deletes files."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at ``location``."""
        fs, path = self._open(location)
        return fs.exists(path)

    def is_folder(self, location: str) -> bool:
        """Return whether ``location`` is a directory. The path must exist."""
        fs, path = self._open(location)
        return fs.getFileStatus(path).isDirectory()

    def extent(self, location: str) -> FileStats:
        """Return the recursive file count and total size of ``location``."""
        fs, path = self._open(location)
        summary = fs.getContentSummary(path)
        return FileStats(summary.getFileCount(), summary.getLength())

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``directory`` that match the glob ``pattern``."""
        escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", directory)
        fs, path = self._open(f"{escaped_dir}/{pattern}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(path) or []
        )

    def touch(self, location: str) -> None:
        """Create an empty file. Creation is atomic, including on object stores."""
        fs, path = self._open(location)
        fs.create(path, True).close()
