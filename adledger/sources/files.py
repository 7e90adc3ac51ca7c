"""Lightweight metadata operations on any file system that Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrameReader, SparkSession

from adledger.session import set_default_conf


def create_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for many small folders, using one listing task per core, not per folder."""
    num_cores = spark.sparkContext.defaultParallelism
    set_default_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_cores
    )
    return spark.read


class Folder:
    """A folder identified by a Hadoop URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._at("")).toString()

    def uri(self) -> str:
        """Return the fully qualified URI, with special characters escaped."""
        return self._system.makeQualified(self._at("")).toUri().toString().rstrip("/")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self.has("")

    def has(self, name: str) -> bool:
        """Return whether the named file or folder exists under this folder."""
        return self._system.exists(self._at(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._at(""))

    def size(self) -> int:
        """Return the total size in bytes of the data at this path."""
        return self._system.getContentSummary(self._at("")).getLength()

    def stamp(self, name: str) -> tuple[int, int]:
        """Return a file's size and modification time."""
        status = self._system.getFileStatus(self._at(name))
        return status.getLen(), status.getModificationTime()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._at(name)):
            raise OSError(f"Could not create {self.path}/{name}")

    def move(self, name: str, target: "Folder") -> None:
        """Move a file to the same relative path under ``target``."""
        self._system.mkdirs(target._at(name).getParent())
        if not self._system.rename(self._at(name), target._at(name)):
            raise OSError(f"Could not move {name} from {self.path} to {target.path}")

    @contextmanager
    def work_folder(self) -> Iterator["Folder"]:
        """Yield a temporary subfolder, deleted on success and kept for recovery on failure."""
        name = uuid.uuid4().hex
        yield self / name
        self._system.delete(self._at(name), True)
