"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the file system for ``path``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under ``directory`` that match ``pattern``."""
        statuses = self._fs.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return [status.getPath().toString() for status in statuses or []]

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_lines(self, path: str) -> list[str]:
        """Read all lines of a small text file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode().splitlines()
        finally:
            stream.close()

    def create(self, path: str, content: bytes = b"") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_parquet(self, directory: str, table: pa.Table) -> None:
        """Write a small table as Parquet from the driver, avoiding the overhead of a Spark job."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        self.create(f"{directory}/part-00000.parquet", buffer.getvalue().to_pybytes())


class OwnedFolder(FileSystem):
    """A newly created, randomly named directory. The library only ever deletes such directories.

    If ``within`` is given, the directory is created in that subdirectory of ``parent``, which is
    also deleted once it is empty.
    """

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, within: str | None = None
    ):
        super().__init__(spark, parent)
        self._holder = within and f"{parent}/{within}"
        self.path = f"{self._holder or parent}/{prefix}{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(self.path))

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)
        if self._holder and not self.glob(self._holder, "*"):
            self._fs.delete(self._path(self._holder), False)

    def remove_at_exit(self) -> None:
        """Mark the directory for Hadoop to delete when the application exits."""
        self._fs.deleteOnExit(self._path(self.path))
