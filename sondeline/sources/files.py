"""Folder utilities for any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system. Never deletes or overwrites pre-existing data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child.path, child._handle = f"{self.path}/{name}", self._child(name)
        return child

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._handle).toString()

    def _child(self, name: str):
        return self._handle.suffix(f"/{name}")

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._system.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._handle).getLength()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._handle)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named subfolder and delete it on exit."""
        temp_folder = self / f"{prefix}_{uuid.uuid4().hex}"
        temp_folder.create()
        try:
            yield temp_folder
        finally:
            temp_folder._system.delete(temp_folder._handle, True)

    def names(self) -> list[str]:
        """Return sorted entry names, except those Spark hides. Empty if the folder is missing."""
        if not self._system.exists(self._handle):
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Folder) -> None:
        """Rename this folder so that its contents appear at ``target`` atomically."""
        self._rename(self._handle, target._handle)

    def move_entry(self, name: str, target: Folder) -> None:
        """Move the named entry into the ``target`` folder."""
        self._rename(self._child(name), target._child(name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._child(f"_draft_{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, self._child(name))

    def _rename(self, source, target) -> None:
        if self._system.exists(target):
            raise FileExistsError(target.toString())
        if not self._system.rename(source, target):
            raise OSError(
                f"Could not rename {source.toString()} to {target.toString()}"
            )
