"""File operations on any Hadoop-compatible storage: local disk, HDFS or an object store."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# Avoids the overhead of a _SUCCESS marker for writes whose completion is tracked elsewhere.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, which resolves to the same location in any later session."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def find(self, folder: str, pattern: str) -> list[str]:
        """List the paths under a folder that match a glob pattern."""
        statuses = self._system.globStatus(
            self._path(f"{escape_glob(folder)}/{pattern}")
        )
        return [status.getPath().toString() for status in statuses or ()]

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder without overwriting. The target's parent folder must exist."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing and renaming a temporary file. Fails if the path exists."""
        temp_path = f"{path}.{uuid4().hex}.tmp"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)


class TemporaryFolder(HadoopFileSystem):
    """A uniquely named folder under ``parent``. The library never deletes anything outside these folders."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"

    def remove(self) -> None:
        self._system.delete(self._path(self.path), True)

    def remove_when_application_ends(self) -> None:
        self.make_folder(self.path)
        self._system.deleteOnExit(self._path(self.path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
