"""Path operations on any Hadoop-compatible file system accessible to Spark."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from functools import cached_property, reduce
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on HDFS, an object store or, in local mode, the local disk."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self._text.rpartition("/")[0])

    def follow(self, relative_path: str) -> SharedPath:
        """Resolve ``relative_path`` against this path, treating ``..`` as the parent directory."""
        segments = relative_path.split("/")
        return reduce(
            lambda acc, segment: acc.parent if segment == ".." else acc / segment,
            segments,
            self,
        )

    def mounted_at(self) -> str | None:
        """Return the OS path if this is on a locally mounted file system, otherwise None."""
        scheme, _, path = self.qualified().partition(":")
        return path if scheme == "file" else None

    def qualified(self) -> str:
        """Return the fully qualified URI, for tools that don't know the default file system."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def children(self) -> list[SharedPath]:
        """List the directory's entries sorted by name; empty if the directory doesn't exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def new_child(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory."""
        child = self / f"{prefix}-{uuid4().hex}"
        child.make_folder()
        return child

    def new_child_until_exit(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self.new_child(prefix)
        self._file_system.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[SharedPath]:
        """Yield a uniquely named subdirectory that is deleted when the block exits."""
        child = self.new_child(prefix)
        try:
            yield child
        finally:
            self._file_system.delete(child._path, True)

    def rename(self, target: SharedPath) -> None:
        """Move to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        """Read a small metadata file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small metadata file."""
        temp_path = SharedPath(self.spark, f"{self._text}.{uuid4().hex}")
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)

    def create_from(self, sources: Iterable[tuple[SharedPath, int]]) -> None:
        """Create a file by concatenating ``sources``, streaming each from its given byte offset."""
        with closing(self._file_system.create(self._path, False)) as target:
            for source, offset in sources:
                with closing(source._file_system.open(source._path)) as stream:
                    stream.seek(offset)
                    stream.transferTo(target)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
