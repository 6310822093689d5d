"""File listing and small text file I/O on any file system accessible to the Spark session."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_modification_time_millis(spark: SparkSession, uri: str) -> int:
    """Return the modification time of the file at an encoded URI, in epoch milliseconds."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getModificationTime()
    )


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's schemes and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self.path = self._new_path(location)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self.file_system.makeQualified(self.path).toString()

    def contains(self, name: str) -> bool:
        return self.file_system.exists(self._new_path(self.path, name))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        root = self.qualified()
        statuses = (
            self.file_system.globStatus(
                self._new_path(f"{escape_glob(root)}/{pattern}")
            )
            or []
        )
        return [
            status.getPath().toString().removeprefix(f"{root}/") for status in statuses
        ]

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self._new_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists.

        Concurrent writes are only detected on file systems where rename does not overwrite, such as HDFS.
        """
        temp_path = self._new_path(self.path, f".{uuid4().hex}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self.file_system.rename(
            temp_path, self._new_path(self.path, name)
        ):
            raise FileExistsError(f"{self.qualified()}/{name}")
