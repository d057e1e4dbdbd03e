"""Paths on any file system that Spark can access: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, with the file system operations that loads need beyond DataFrame I/O."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._resolved
        return fs.exists(path)

    def children(self) -> list[Location]:
        """Return the folder's entries sorted by name, or an empty list if it does not exist."""
        return [
            self / name
            for name in sorted(status.getPath().getName() for status in self._entries())
        ]

    def n_children(self) -> int:
        return len(self._entries())

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme, as a catalog reports it."""
        fs, path = self._resolved
        return fs.makeQualified(path).toString()

    def make_folder(self) -> None:
        fs, path = self._resolved
        fs.mkdirs(path)

    def read_text(self) -> str:
        fs, path = self._resolved
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        # Spark's readers ignore files whose names start with an underscore.
        temp_file = Location(
            self.spark, f"{self.uri.removesuffix(self.name)}_{uuid.uuid4().hex}.draft"
        )
        fs, path = temp_file._resolved
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist."""
        fs, path = self._resolved
        _, destination = target._resolved
        if fs.exists(destination):
            raise FileExistsError(target.uri)
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def _entries(self):
        fs, path = self._resolved
        return fs.listStatus(path) if fs.isDirectory(path) else []

    @cached_property
    def _resolved(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Location):
    """A uniquely named folder owned by this run. The library never deletes any other kind of path.

    When used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent.uri}/{label}-{uuid.uuid4().hex}")

    def __enter__(self) -> OwnedFolder:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.discard()

    def discard(self) -> None:
        fs, path = self._resolved
        fs.delete(path, True)

    def discard_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.make_folder()
        fs, path = self._resolved
        fs.deleteOnExit(path)
