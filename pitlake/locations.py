"""Path utilities for the cluster's configured file system."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# For ``maxFileAge``. By default a file stream skips files a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "100000d"


class Location:
    """A file or directory accessed through the Hadoop FileSystem API. Supports metadata operations only."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike | Location):
        self.spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._text.rstrip('/')}/{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._text.rstrip("/").rpartition("/")[2]

    def qualified(self) -> Location:
        """Return this location as a fully qualified URI, including the scheme."""
        return Location(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def children(self) -> Iterator[Location]:
        """Lazily yield the entries of this directory, or nothing if it does not exist."""
        if self.exists():
            for status in self._file_system.listStatus(self._path):
                yield self / status.getPath().getName()

    def modified_at(self) -> float:
        """Return the modification time in epoch seconds (file system clock), or 0 if the path does not exist."""
        return (
            self._file_system.getFileStatus(self._path).getModificationTime() / 1000
            if self.exists()
            else 0
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        """Write an empty marker file."""
        self._file_system.create(self._path, True).close()

    def move_to(self, target: Location) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def new_child(self, prefix: str) -> OwnedLocation:
        """Return a unique child path made of ``prefix`` and a random suffix."""
        return OwnedLocation(self.spark, self / f"{prefix}-{os.urandom(8).hex()}")


class OwnedLocation(Location):
    """A path generated by this run with ``Location.new_child``. Only these paths can be deleted."""

    def remove(self, first: str | None = None) -> None:
        """Delete this path recursively. Use ``first`` to delete a marker file before the data it refers to."""
        if first:
            self._file_system.delete((self / first)._path, False)
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this path when the Spark application exits."""
        self._file_system.deleteOnExit(self._path)
