"""File listing and marker file utilities for any file system accessible to the Spark session."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """Metadata that identifies a version of a file."""

    path: str
    size: int
    modified: int


class FileSystem:
    """Wrapper for Hadoop FileSystem operations not exposed by the DataFrame reader and writer."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._open(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        fs, hadoop_path = self._open(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def describe(self, path: str) -> FileInfo:
        """Return a path's size (recursive for directories) and modification time."""
        fs, hadoop_path = self._open(path)
        size = fs.getContentSummary(hadoop_path).getLength()
        return FileInfo(path, size, fs.getFileStatus(hadoop_path).getModificationTime())

    def touch(self, path: str) -> None:
        """Create an empty file and any missing parent directories. Fails if the file exists."""
        fs, hadoop_path = self._open(path)
        fs.create(hadoop_path, False).close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not exist."""
        (fs, source_path), (_, target_path) = self._open(source), self._open(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"cannot move {source} to {target}")

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
