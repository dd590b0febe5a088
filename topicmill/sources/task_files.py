"""Direct file I/O from tasks, for formats that Spark has no reader or writer for.

Tasks access files through PyArrow, which supports local mounts, HDFS and common object stores.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from topicmill.sources.filesystem import FileSystem

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class TaskFolder:
    """A serializable handle to a directory (URI or absolute local path) that tasks can use without a session."""

    uri: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "TaskFolder":
        """Resolve a directory path as Spark would. Raises ``ValueError`` if PyArrow cannot access it."""
        task_folder = cls(
            path
            if "://" in path and not path.startswith("file:")
            else FileSystem(spark).uri(path)
        )
        try:
            task_folder.locate("")
        except (pa.ArrowException, OSError) as exc:
            raise ValueError(
                f"tasks can't open {path}, because PyArrow has no access to it: {exc}"
            ) from exc
        return task_folder

    @classmethod
    def create(
        cls, spark: SparkSession, path: str
    ) -> tuple["TaskFolder", Callable[[], None]]:
        """Create a new directory and return it with a cleanup callback that deletes it."""
        return cls.of(spark, path), FileSystem(spark).make_folder(path)

    def locate(self, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
        scheme, colon, rest = self.uri.partition(":")
        fs, path = pyarrow.fs.FileSystem.from_uri(
            _SCHEME_ALIASES.get(scheme, scheme) + colon + rest
        )
        return fs, f"{path}/{name}"

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for reading. Local files are memory-mapped so that tasks on the same host share memory."""
        fs, path = self.locate(name)
        return (
            pa.memory_map(path)
            if isinstance(fs, pyarrow.fs.LocalFileSystem)
            else fs.open_input_file(path)
        )

    def new_file(self, name: str) -> pa.NativeFile:
        fs, path = self.locate(name)
        return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)

    def move(self, name: str, target: "TaskFolder", new_name: str) -> None:
        """Move a file within its file system. The move is idempotent, so task retries are safe."""
        (fs, source_path), (_, target_path) = self.locate(name), target.locate(new_name)
        source_info, target_info = fs.get_file_info([source_path, target_path])
        if source_info.is_file or not target_info.is_file:
            fs.move(source_path, target_path)

    @contextmanager
    def publishing(
        self, name: str, staging_dir: "TaskFolder | None" = None
    ) -> Iterator[pa.NativeFile]:
        """Yield a temporary file in ``staging_dir`` (default: this directory) and move it to ``name`` on success."""
        staging_dir = staging_dir or self
        temp_name = f"{uuid.uuid4().hex}.draft"
        with staging_dir.new_file(temp_name) as file:
            yield file
        staging_dir.move(temp_name, self, name)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[TaskFolder]:
    """Yield a new staging subdirectory and delete it on exit, including any files left by failed tasks."""
    staging_dir, cleanup = TaskFolder.create(
        spark, f"{parent}/_drafts-{uuid.uuid4().hex}"
    )
    try:
        yield staging_dir
    finally:
        cleanup()
