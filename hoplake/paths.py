"""Path utilities for any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Marker file that Spark creates in the output directory once a write is committed.
SUCCESS_MARKER = "_SUCCESS"

# Writer option that produces the marker even on clusters that disable it.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class StorePath:
    """An absolute Hadoop path that supports listing, reading and writing, but not deletion."""

    def __init__(
        self, spark: SparkSession, path: str | JavaObject, fs: JavaObject | None = None
    ) -> None:
        """Resolve a path or URI. Internal callers pass a Hadoop ``Path`` and its ``FileSystem`` instead."""
        if fs is None:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
            fs = hadoop_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            )
            path = fs.makeQualified(hadoop_path)
        self.spark = spark
        self._path = path
        self._store = fs

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, relative: str) -> StorePath:
        return StorePath(self.spark, self._path.suffix(f"/{relative}"), self._store)

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> StorePath:
        """The parent directory."""
        return StorePath(self.spark, self._path.getParent(), self._store)

    def beside(self, suffix: str) -> StorePath:
        """Return a hidden sibling path for metadata that must survive an overwrite of this directory."""
        return self.parent / f"_{self.name}_{suffix}"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._store.exists(self._path)

    def is_committed(self) -> bool:
        """Return whether this directory has the success marker of a committed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, sorted and relative to this directory."""
        depth = len(pattern.split("/"))
        matches = self._store.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def file_count(self) -> int:
        """Count the files under this directory recursively."""
        return (
            self._store.getContentSummary(self._path).getFileCount()
            if self.exists()
            else 0
        )

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._store.mkdirs(self._path):
            raise OSError(f"cannot create {self}")

    def move_to(self, target: StorePath) -> None:
        """Move this file to ``target``, whose parent directory must exist."""
        if not self._store.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def touch(self) -> None:
        """Create an empty marker file."""
        self._store.create(self._path).close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file atomically."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically."""
        temp_path = self.parent / f".draft-{uuid4().hex}"
        stream = self._store.create(temp_path._path)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        try:
            stream = self._store.open(self._path)
        except Py4JJavaError as error:
            if self.exists():
                raise
            raise FileNotFoundError(str(self)) from error
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedFolder(StorePath):
    """A directory with a unique random name. It is the only kind of path that the library deletes."""

    def __init__(self, parent: StorePath, label: str) -> None:
        unique_path = parent / f"{label}-{uuid4().hex}"
        super().__init__(unique_path.spark, unique_path._path, unique_path._store)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._store.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Create the directory now and delete it when the application exits."""
        self.make_folder()
        self._store.deleteOnExit(self._path)


@contextmanager
def marker(parent: StorePath, label: str) -> Iterator[OwnedFolder]:
    """Create a marker directory that is visible to other jobs for the duration of a ``with`` block."""
    marker_dir = OwnedFolder(parent, label)
    marker_dir.make_folder()
    try:
        yield marker_dir
    finally:
        marker_dir.discard()
