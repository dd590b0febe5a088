"""Basic file operations on any Hadoop file system: local, HDFS or an object store."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Lists directories and reads and writes small text files using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, for libraries unaware of Spark's default file system."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def names(self, path: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it doesn't exist."""
        fs, hadoop_path = self._open(path)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def make_folder(self, path: str) -> Callable[[], None]:
        """Create a new directory and return a cleanup callback that deletes it."""
        fs, hadoop_path = self._open(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        return lambda: fs.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a text file."""
        fs, hadoop_path = self._open(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, text)
        self._rename(temp_path, path)

    @contextmanager
    def publishing_folder(self, path: str) -> Iterator[str]:
        """Yield a staging directory path, and rename it to ``path`` only if the block succeeds."""
        staging_dir = f"{path.rpartition('/')[0]}/_drafts-{uuid.uuid4().hex}"
        cleanup = self.make_folder(staging_dir)
        try:
            yield f"{staging_dir}/draft"
            self._rename(f"{staging_dir}/draft", path)
        finally:
            cleanup()

    def _rename(self, source_path: str, target_path: str) -> None:
        fs, hadoop_path = self._open(source_path)
        if not fs.rename(hadoop_path, self._path(target_path)):
            raise OSError(f"could not create {target_path}")
