"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._path)
        return [entries[index].getPath().getName() for index in range(len(entries))]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching the glob pattern, or None."""
        matches = self._system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        return self.create(text.encode())

    def create(self, content: bytes) -> bool:
        """Create the file atomically by renaming a temp file. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self.exists() and self._system.rename(temp_path, self._path)


class OwnedFolder(Location):
    """A uniquely named folder that only this run writes to, and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)


class TemporaryFolder(OwnedFolder):
    """A temporary folder for scratch tables, created on initialization."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent, "rentledger-")
        self._system.mkdirs(self._path)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
