"""File operations used by tables, on any file system that Spark is configured for."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it doesn't exist."""
        path = self._path(directory)
        entries = self._system.listStatus(path) if self._system.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under a directory that match a glob pattern."""
        entries = (
            self._system.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )
        relative_parts = (
            entry.getPath().toString().split("/")[-pattern.count("/") - 1 :]
            for entry in entries
        )
        return sorted("/".join([directory, *parts]) for parts in relative_parts)

    def size(self, directory: str) -> int:
        """Return the total size of a directory in bytes."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def read(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Create a small text file atomically. Never overwrites an existing file."""
        directory, _, name = path.rpartition("/")
        temp_path = f"{directory}/_{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Never overwrites an existing target."""
        self.make_folder(target.rpartition("/")[0])
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"{target} was written by someone else")

    def remove(self, path: str) -> None:
        """Delete a file or directory recursively. Use only on paths that the caller created."""
        self._system.delete(self._path(path), True)
