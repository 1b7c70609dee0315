"""Directory listings and small metadata files on any file system configured for Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or the local disk. `folder / name` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The normalised, fully qualified path, including its scheme."""
        return (
            self._file_system().makeQualified(self._hadoop_path(self.path)).toString()
        )

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path(self.path))

    def is_file(self) -> bool:
        return self._file_system().getFileStatus(self._hadoop_path(self.path)).isFile()

    def create(self) -> None:
        self._file_system().mkdirs(self._hadoop_path(self.path))

    def glob(self, pattern: str) -> list[Folder]:
        """Return the paths under this directory that match `pattern`, sorted by path."""
        paths = sorted(status.getPath().toString() for status in self._matches(pattern))
        return [Folder(self.spark, path) for path in paths]

    def any_data_file(self) -> Folder | None:
        """Return an arbitrary Parquet file in this directory, or None if there are none."""
        statuses = self._matches("*.parquet")
        return (
            Folder(self.spark, statuses[0].getPath().toString()) if statuses else None
        )

    def read_note(self, name: str) -> str | None:
        """Read the small text file `name`, or return None if it does not exist."""
        if not (self / name).exists():
            return None
        stream = self._file_system().open(self._hadoop_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def last_bytes(self, num_bytes: int) -> bytes:
        """Read up to `num_bytes` bytes from the end of this file."""
        file_system = self._file_system()
        path = self._hadoop_path(self.path)
        stream = file_system.open(path)
        try:
            stream.seek(max(file_system.getFileStatus(path).getLen() - num_bytes, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move_into(self, target: Folder) -> None:
        """Move this directory's Parquet files into `target`, keeping its existing files."""
        moves = [(self, target)]
        if target.exists():
            moves = [(file, target / file.name) for file in self.glob("*.parquet")]
        target.parent.create()
        file_system = self._file_system()
        for src, dst in moves:
            if not file_system.rename(
                self._hadoop_path(src.path), self._hadoop_path(dst.path)
            ):
                raise OSError(f"Could not move {src.path} to {dst.path}.")

    def add_note(self, name: str, text: str = "") -> None:
        """Atomically create the small text file `name` unless it already exists."""
        if (self / name).exists():
            return
        file_system = self._file_system()
        temp_path = self._hadoop_path(f"{self.path}/_draft-{uuid.uuid4().hex}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        file_system.rename(temp_path, self._hadoop_path(f"{self.path}/{name}"))
        if not (self / name).exists():
            raise OSError(f"Could not write {self.path}/{name}.")

    @contextmanager
    def scratch(self) -> Iterator[Folder]:
        """Create a temporary subdirectory and delete it if the block succeeds.

        On failure it is kept so that the next run can recover from it.
        """
        temp_dir = self / uuid.uuid4().hex
        temp_dir.create()
        yield temp_dir
        self._file_system().delete(self._hadoop_path(temp_dir.path), True)

    def _matches(self, pattern: str):
        escaped = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return (
            self._file_system().globStatus(self._hadoop_path(f"{escaped}/{pattern}"))
            or []
        )

    def _hadoop_path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    def _file_system(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
