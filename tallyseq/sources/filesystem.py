"""Directory listing and small text file I/O on any file system Spark is configured for: local, HDFS or object store."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop FileSystem for ``folder``, since PySpark does not provide one."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Raise ``OSError`` if the target exists or the rename fails."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Cannot rename {source} to {target}")

    def names(self, folder: str) -> list[str]:
        """Return the entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        ]

    def count(self, pattern: str) -> int:
        """Count the files and folders matching a path or glob."""
        return len(self._hadoop.globStatus(self._path(pattern)) or [])

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files and folders matching a path or glob."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return sum(
            self._hadoop.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def read_text(self, path: str) -> str:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> bool:
        """Create a text file atomically by renaming a temporary file. Return False if the path already exists."""
        if self.exists(path):
            return False
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._hadoop.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return self._hadoop.rename(temp_path, self._path(path))
