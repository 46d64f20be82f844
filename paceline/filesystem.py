"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, in any form accepted by a Spark reader."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> HadoopPath:
        """Create a path from a percent-encoded file URI, as reported by Spark."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path uses the ``file`` scheme, so it can be opened without Hadoop."""
        return self._fs.getUri().getScheme() == "file"

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def modified_millis(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def matches(self, pattern: str) -> list[HadoopPath]:
        """Return the paths under this directory that match the glob ``pattern``."""
        statuses = self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []
        depth = pattern.count("/") + 1
        return [
            self / "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def rename_to(self, target: HadoopPath) -> None:
        """Rename this file or directory to ``target``. Raise ``FileExistsError`` if it exists or the rename fails."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark this path for deletion when the application exits. The path must already exist."""
        self._fs.deleteOnExit(self._path)
