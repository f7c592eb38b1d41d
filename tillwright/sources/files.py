"""Basic file operations for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillwright.session import scratch_folder


class Folder:
    """A folder on a Hadoop-compatible file system. Names are resolved relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.root)).toUri().toASCIIString()
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def children(self, name: str) -> list[str]:
        """List the entry names of a subfolder in sorted order."""
        entries = self._fs.globStatus(self._resolve(f"{name}/*"))
        return [status.getPath().getName() for status in entries]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if the file already exists."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        target = self._resolve(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self.path(new_name))
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._resolve(name), target):
            raise OSError(f"Cannot move {self.path(name)} to {self.path(new_name)}")

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch folder, yield its path and delete it on exit."""
    folder = Folder(spark, scratch_folder(spark, "temporary"))
    temp_path = folder._hadoop_path(folder.root)
    folder._fs.mkdirs(temp_path)
    try:
        yield folder.root
    finally:
        folder._fs.delete(temp_path, True)
