"""Versioned snapshots of job state, stored as directories of Parquet tables.

Each write attempt uses its own directory and ends with a commit marker. Readers skip uncommitted
directories, so an interrupted job leaves the previous version intact. Only one job may write to a
state directory at a time.
"""

import json
import re
import uuid
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicmill.sources.filesystem import FileSystem

COMMIT_MARKER = "_COMMITTED"
# Tables with this column are partitioned by it, which enables partition pruning.
PART = "part"
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Snapshot:
    """A committed version, consisting of named tables and JSON metadata (``facts``)."""

    spark: SparkSession
    folder: str
    version: int
    schemas: dict
    facts: dict

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            f"{self.folder}/{name}"
        )


class SnapshotStore:
    """Manages the snapshots in a state directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = FileSystem(spark)
        self._written = deque()

    def commit(self, version: int, tables: dict[str, DataFrame], **facts) -> Snapshot:
        """Write the tables and commit them atomically as one snapshot."""
        version_dir = f"{self.folder}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        self._written.append((version, self._files.make_folder(version_dir)))
        for name, table in tables.items():
            table.write.parquet(
                f"{version_dir}/{name}",
                partitionBy=PART if PART in table.columns else None,
            )
        schemas = {name: table.schema.jsonValue() for name, table in tables.items()}
        self._files.publish_text(
            f"{version_dir}/{COMMIT_MARKER}",
            json.dumps({"schemas": schemas, "facts": facts}),
        )
        return Snapshot(self.spark, version_dir, version, schemas, facts)

    def expire(self, before: int) -> None:
        """Delete versions older than ``before`` written by this instance. Versions from previous runs are kept."""
        while self._written and self._written[0][0] < before:
            _, cleanup = self._written.popleft()
            cleanup()

    def newest_first(self, before: int | None = None) -> Iterator[Snapshot]:
        """Yield one committed snapshot per version older than ``before``, newest first."""
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self._files.names(self.folder))
        )
        for version, name in sorted(
            ((int(match[1]), match[0]) for match in matches), reverse=True
        ):
            path = f"{self.folder}/{name}"
            if (before is None or version < before) and self._files.exists(
                f"{path}/{COMMIT_MARKER}"
            ):
                before = version
                yield Snapshot(
                    self.spark,
                    path,
                    version,
                    **json.loads(self._files.read_text(f"{path}/{COMMIT_MARKER}")),
                )

    def latest(self, before: int | None = None) -> Snapshot | None:
        return next(self.newest_first(before), None)

    def current(self) -> Snapshot:
        """Return the latest snapshot, or raise ``FileNotFoundError`` if there is none."""
        snapshot = self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"{self.folder} holds no complete state")
        return snapshot
