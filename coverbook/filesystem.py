"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        self._root = self._path_class(str(path))
        self._filesystem = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def _child(self, name: str):
        return self._path_class(self._root, name)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves consistently on every node."""
        return self._filesystem.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Check whether a file or directory exists under this directory."""
        return self._filesystem.exists(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names of this directory or a subdirectory; empty if missing."""
        if not self.has(subfolder):
            return []
        statuses = self._filesystem.listStatus(self._child(subfolder))
        # Concatenate in the JVM: one Py4J call per entry is slow once a stream has many versions.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def make(self, name: str) -> None:
        """Create a directory if it does not exist."""
        self._filesystem.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._filesystem.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._child(new_name)
        if self.has(new_name) or not self._filesystem.rename(self._child(name), target):
            raise OSError(f"cannot rename {name} to {target.toString()}")

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically, so readers never see a partial write."""
        with closing(
            self._filesystem.create(self._child(f"{name}.draft"), False)
        ) as stream:
            stream.write(bytearray(text.encode()))
        self.rename(f"{name}.draft", name)
