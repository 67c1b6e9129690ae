"""Filesystem operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work wherever Spark can store a table.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on any filesystem the session can access. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        self._arrays = getattr(
            spark.sparkContext._jvm, "org.apache.commons.lang3.ArrayUtils"
        )
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._files.makeQualified(location).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        statuses = self._files.globStatus(self._entry(pattern)) or []
        return [
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        ]

    def fingerprint(self) -> int:
        """Return a hash that changes when entries are added or removed. Much faster than fetching their names."""
        return self._arrays.hashCode(self._files.globStatus(self._entry("*")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subdirectory."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def file_sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file matching a glob pattern."""
        return [
            status.getLen()
            for status in self._files.globStatus(self._entry(pattern)) or []
        ]

    def make_folder(self, name: str) -> None:
        """Create a subdirectory, including any missing parents."""
        self._files.mkdirs(self._entry(name))

    def touch(self, name: str) -> None:
        """Create an empty file. Fails if it exists."""
        self._files.create(self._entry(name), False).close()

    def write(self, name: str, content: bytes) -> None:
        """Create a small file. Fails if it exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within this directory."""
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only on entries the caller created."""
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
