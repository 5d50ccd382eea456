"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in name)


class SharedPath:
    """A path or URI resolved with the session's Hadoop configuration. Intended for metadata, not table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location}/{child}")

    @cached_property
    def _path(self):
        return self._spark._jvm.org.apache.hadoop.fs.Path(self._location)

    @cached_property
    def _filesystem(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._filesystem.makeQualified(self._path).toString()

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of this directory's contents."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        )

    def last_child(self, suffix: str) -> "SharedPath | None":
        """Return the last file by name that ends in ``suffix``, without fetching the full listing from the JVM."""
        pattern = SharedPath(self._spark, f"{escape_glob(self._location)}/*{suffix}")
        sorted_matches = self._filesystem.globStatus(pattern._path)
        return self / sorted_matches[-1].getPath().getName() if sorted_matches else None

    def read_text(self) -> str:
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_file = SharedPath(
            self._spark, f"{self._location}.{uuid.uuid4().hex}.draft"
        )
        stream = self._filesystem.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._filesystem.rename(temp_file._path, self._path):
            raise FileExistsError(self._location)

    def new_scratch_folder(self, prefix: str) -> "SharedPath":
        """Create a randomly named subdirectory that is deleted when the application exits."""
        scratch_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._filesystem.mkdirs(scratch_dir._path)
        self._filesystem.deleteOnExit(scratch_dir._path)
        return scratch_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["SharedPath"]:
        """Like ``new_scratch_folder``, but the directory is deleted as soon as the ``with`` block exits."""
        temp_dir = self.new_scratch_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._filesystem.delete(temp_dir._path, True)
            self._filesystem.cancelDeleteOnExit(temp_dir._path)
