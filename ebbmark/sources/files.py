"""Read and write small text files on any file system Spark is configured for (local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified Hadoop ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


class Folder:
    """An append-only directory: files can be listed, read and created, but not overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._location = resolve_hadoop_path(spark, path)
        self.path: str = self._location.toString()

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, subdir: str = ".") -> list[str]:
        """List the immediate children of this directory or ``subdir``; return an empty list if it doesn't exist."""
        if not self.has(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._child(subdir))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. No other writer may use the same ``name``."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(self._child(name).getParent())
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.path}/{name}")
