"""File operations on any Hadoop-compatible filesystem that Spark is configured to access."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from shoptrail.errors import FolderInUseError


class StoragePath:
    """A file or folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.filesystem = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.path}/{name}")

    def sibling(self, label: str) -> "StoragePath":
        """Return a unique sibling path of the form ``<path>.<label>-<id>``."""
        return StoragePath(self.spark, f"{self.path}.{label}-{uuid.uuid4().hex[:12]}")

    def url(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self.filesystem.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self.filesystem.exists(self.hadoop_path)

    def holds_anything(self) -> bool:
        """Return whether this path is a file or a non-empty folder."""
        return (
            self.exists()
            and self.filesystem.listStatusIterator(self.hadoop_path).hasNext()
        )

    def matches(self, pattern: str) -> Iterator[str]:
        """Return the paths in this folder that match a glob pattern, in descending name order."""
        statuses = self.filesystem.globStatus((self / pattern).hadoop_path) or []
        return (
            statuses[i].getPath().toString() for i in reversed(range(len(statuses)))
        )

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self.filesystem.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. It must not already exist."""
        temp_file = self.sibling("draft")
        stream = self.filesystem.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "StoragePath") -> None:
        """Move this file or folder to ``target``, which must not exist."""
        if target.exists() or not self.filesystem.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FolderInUseError(
                f"Cannot move {self.path} to {target.path}; is another job writing there?"
            )
