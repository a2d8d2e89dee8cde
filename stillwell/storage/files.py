"""File utilities for any file system that Spark supports, built on the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def uri_to_location(uri: str) -> str:
    """Convert a file URI reported by Spark to the format of :meth:`SharedPath.absolute`."""
    return unquote(uri).replace(":///", ":/", 1)


class SharedPath:
    """A file or directory on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the directory's entry names in ascending order, or an empty list if it does not exist."""
        return [entry.getPath().getName() for entry in self._entries()]

    def last_name(self) -> str | None:
        """Return the last of :meth:`names` without fetching the other names from the JVM."""
        entries = self._entries()
        return entries[-1].getPath().getName() if len(entries) else None

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def create_text(self, text: str, drafts: str) -> None:
        """Create a file atomically by writing it to the staging directory ``drafts`` and renaming it."""
        temp_file = SharedPath(self._spark, f"{drafts}/{uuid.uuid4().hex}")
        temp_file.write_bytes(text.encode())
        self._file_system.mkdirs(self._path.getParent())
        if self.exists() or not self._file_system.rename(temp_file._path, self._path):
            raise FileExistsError(self._location)

    def _entries(self):
        """List the directory with a glob, which unlike a plain listing returns entries sorted by name."""
        return self._file_system.globStatus(self._path.suffix("/*")) or []


class ManagedFolder(SharedPath):
    """A unique directory created by this run. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/stillwell-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
