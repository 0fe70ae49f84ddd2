"""Path operations for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

from contextlib import ExitStack
from typing import Any

from pyspark.sql import SparkSession

from meterhouse.errors import LoadError


class StoragePath:
    """A file or directory path that wraps the Hadoop FileSystem operations used by this library."""

    def __init__(self, file_system: Any, path_class: Any, uri: str) -> None:
        self._file_system = file_system
        self._path_class = path_class
        self._uri = uri

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> StoragePath:
        """Resolve ``path`` as Spark's readers and writers would."""
        path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = path_class(path)
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(
            file_system, path_class, file_system.makeQualified(hadoop_path).toString()
        )

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, child: str) -> StoragePath:
        return self._at(f"{self._uri.rstrip('/')}/{child}") if child else self

    @property
    def name(self) -> str:
        """The final path component."""
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        """The parent directory."""
        return self._at(self._hadoop_path.getParent().toString())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding hidden ones that Spark's readers skip."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        if not self._file_system.mkdirs(self._hadoop_path):
            raise LoadError(f"could not create {self}")

    def make_temporary_child(
        self, name: str, exit_stack: ExitStack | None = None
    ) -> StoragePath:
        """Create a new temporary subdirectory that is deleted when ``exit_stack`` closes or the application exits."""
        temp_dir = self / name
        if temp_dir.exists():
            raise LoadError(f"{temp_dir} exists already")
        temp_dir.make_folder()
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        if exit_stack is not None:
            exit_stack.callback(self._file_system.delete, temp_dir._hadoop_path, True)
        return temp_dir

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise LoadError(f"cannot move {self}: {target} exists already")
        target.parent.make_folder()
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise LoadError(f"could not move {self} to {target}")

    def remove_file(self) -> None:
        """Delete this file. The delete is non-recursive, so it fails on a non-empty directory."""
        self._file_system.delete(self._hadoop_path, False)

    @property
    def _hadoop_path(self) -> Any:
        return self._path_class(self._uri)

    def _at(self, uri: str) -> StoragePath:
        return StoragePath(self._file_system, self._path_class, uri)
