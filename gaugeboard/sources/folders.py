"""Folder operations for any file system that Spark can access."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrameWriter, SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class Folder:
    """A location on a Hadoop-compatible file system. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, so it matches only this location."""
        return _GLOB_CHARACTER.sub(r"\\\g<0>", self.uri)

    def child(self, name: str) -> Folder:
        """Return the child path with the given name, whether or not it exists."""
        child = copy.copy(self)
        child.uri = f"{self.uri}/{name}"
        return child

    def exists(self) -> bool:
        """Return whether a file or folder exists at this location."""
        return self._files.exists(self._new_path(self.uri))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._new_path(self.uri)).getLength()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._new_path(self.uri))

    def descending(self, pattern: str) -> Iterator[Folder]:
        """Yield the entries that match a glob pattern, in descending name order."""
        entries = self._matches(pattern)
        depth = pattern.count("/") + 1
        for index in reversed(range(len(entries))):
            yield self.child(
                "/".join(entries[index].getPath().toString().split("/")[-depth:])
            )

    def data_files(self) -> dict[str, int]:
        """Return the name and size of each file directly in this folder that Spark would read."""
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in self._matches("[^._]*")
            if entry.isFile()
        }

    def keep_first(self, name: str, value: str) -> str:
        """Store a short value as a marker folder under ``name`` if none exists, and return the stored value."""
        if existing_marker := next(self.child(name).descending("*"), None):
            return existing_marker.name
        self.child(f"{name}/{value}").create()
        return value

    def move_to(self, target: Folder) -> None:
        """Rename this entry, creating the target's parents.

        Like Spark's own streaming checkpoints, callers rely on the file system renaming atomically.
        """
        destination = self._new_path(target.uri)
        self._files.mkdirs(destination.getParent())
        if target.exists() or not self._files.rename(
            self._new_path(self.uri), destination
        ):
            raise FileExistsError(
                f"cannot move {self.uri}: another writer may have added {target.uri}"
            )

    def add_parquet(self, name: str, writer: DataFrameWriter) -> None:
        """Write Parquet files to a staging folder, then atomically rename it to the new subfolder ``name``."""
        staging_dir = self.child(f"_pending/{uuid.uuid4().hex}")
        writer.parquet(staging_dir.uri)
        staging_dir.move_to(self.child(name))

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._new_path(f"{self.pattern}/{pattern}")) or []
