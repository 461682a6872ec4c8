"""File operations using the Hadoop FileSystem API, compatible with any storage Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class File(NamedTuple):
    name: str
    size: int
    modified_millis: int


class Folder:
    """A directory on a Hadoop-compatible file system. All paths are relative to `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._new_path(f"{self.root}/{path}")

    def exists(self, path: str = "") -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str = "") -> bool:
        return self._system.isFile(self._path(path))

    def children(self, path: str = "") -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def files(self, path: str) -> Iterator[File]:
        """Recursively yield the non-hidden files in a directory, or nothing if it does not exist."""
        for status in (
            self._system.listStatus(self._path(path)) if self.exists(path) else []
        ):
            child = status.getPath().getName()
            if child.startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self.files(f"{path}/{child}")
            else:
                yield File(
                    f"{path}/{child}", status.getLen(), status.getModificationTime()
                )

    def sql_location(self) -> str:
        """Return the fully qualified URI as a SQL string literal for a table's LOCATION clause."""
        uri = self._system.makeQualified(self._path("")).toString()
        return "'" + uri.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def move(self, source_path: str, target_path: str) -> None:
        """Rename a file or directory without overwriting an existing `target_path`."""
        target = self._path(target_path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path(source_path), target
        ):
            raise FileExistsError(f"cannot create {self.root}/{target_path}")

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique hidden staging path and delete anything left there on exit."""
        staging_path = f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._system.delete(self._path(staging_path), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def first_line(self, path: str) -> str:
        """Read the first line of a UTF-8 file, stripping any byte order mark."""
        java_io = self._jvm.java.io
        reader = java_io.BufferedReader(
            java_io.InputStreamReader(self._system.open(self._path(path)), "UTF-8")
        )
        try:
            return (reader.readLine() or "").removeprefix("\ufeff")
        finally:
            reader.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode("utf-8"))

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing to a staging path and renaming it."""
        with self.draft() as staging_path:
            stream = self._system.create(self._path(staging_path), False)
            try:
                stream.write(content)
            finally:
                stream.close()
            self.move(staging_path, path)
