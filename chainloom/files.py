"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Directory:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, independent of a machine's defaults."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with the given name."""
        return self._system.exists(self._child(name))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names starting with `prefix`; empty if the directory is missing."""
        if not self._system.exists(self._location):
            return []
        names = [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        ]
        return sorted(name for name in names if name.startswith(prefix))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises FileExistsError if it already exists."""
        temp_path = self._child(f".{uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._path_class(self._location, name)


class UniqueDirectory(Directory):
    """A directory with a unique random name. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def discard(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._location, True)
