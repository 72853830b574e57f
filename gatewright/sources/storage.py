"""Path operations on the cluster's file system, using the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import SparkSession


class StoragePath:
    """A path on local disk, HDFS or an object store. Use ``str()`` to pass it to Spark readers."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._text.rstrip('/')}/{name}")

    def named_after(self, value: str) -> StoragePath:
        """Return a child path named after a data value, escaped to prevent path traversal."""
        return self / (quote(value, safe="").replace(".", "%2E") or "%")

    def absolute(self) -> str:
        """Return the fully qualified path, for consumers that would resolve a relative path differently."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def children(self) -> Iterator[str]:
        """Lazily yield the names of this folder's direct children, or nothing if it does not exist."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            listing = file_system.listStatusIterator(path)
            while listing.hasNext():
                yield listing.next().getPath().getName()

    def child_names(self) -> list[str]:
        return sorted(self.children())

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        file_system, path = self._resolve()
        _, temp_path = StoragePath(
            self.spark, f"{path.getParent()}/_{path.getName()}.unfinished"
        )._resolve()
        stream = file_system.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(self._text)

    def move_to(self, target: StoragePath) -> None:
        """Rename this folder to ``target``, which must be on the same file system and must not exist."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"{self} cannot be renamed to {target}")

    def create_temporary_folder(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion when the application exits."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(self._text)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._text)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
