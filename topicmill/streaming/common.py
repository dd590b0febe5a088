"""Shared streaming utilities for deduplication, checkpointing and running totals."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicmill.runtime import changed_settings
from topicmill.sources.snapshots import SnapshotStore

# Deduplication state never expires, so store it on disk rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Number of previous batch results that a running job retains for readers still using them.
RETAINED_BATCHES = 100


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, however late duplicates arrive. Only the keys are stored in state.

    Spark shuffles all rows for a key to one task before dropping duplicates. Deduplicating within
    each Arrow batch first reduces skew from hot keys.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_position", [np.arange(batch.num_rows)]
            )
            first_positions = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_position", "min")]
            )
            yield batch.take(first_positions["_position_min"].combine_chunks())

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates(keys)


class StreamingJob(ABC):
    """Base class for a streaming query that stores its checkpoint and output under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or restart the job.

        With a trigger ``interval`` such as "1 minute" it keeps running; otherwise it processes the available
        data and stops. ``state_partitions`` cannot change after the first start. It defaults to the session's
        shuffle partition count, or to the core count in a local session where that is unset.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(stream)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        conf = stream.sparkSession.conf
        sc = self.spark.sparkContext
        defaults = dict(STATE_STORE_DEFAULTS)
        if sc.master.partition("[")[0] == "local":
            defaults[_SHUFFLE_PARTITIONS_KEY] = sc.defaultParallelism
        overrides = {
            key: value for key, value in defaults.items() if conf.get(key, None) is None
        }
        if state_partitions is not None:
            overrides[_SHUFFLE_PARTITIONS_KEY] = state_partitions
        # The query copies the session config on start, so the overrides can be reverted afterwards.
        with changed_settings(stream.sparkSession, overrides):
            return writer.start()


class RunningTotalsJob(StreamingJob):
    """A job that maintains running totals grouped by ``keys``, updated after each micro-batch.

    Updates are idempotent: version n is computed from the previous version and batch n, so replaying
    a batch after a failure reproduces the same version without double counting.
    """

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._snapshots = SnapshotStore(spark, f"{folder}/totals")

    @abstractmethod
    def fresh(self, stream: DataFrame) -> DataFrame:
        """Return the stream rows to include in the totals."""

    @abstractmethod
    def totals_of(self, batch: DataFrame) -> DataFrame:
        """Aggregate a micro-batch from ``fresh`` into one row per key with additive columns."""

    def totals(self) -> DataFrame:
        return self._snapshots.current().table("totals")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.fresh(stream).writeStream.foreachBatch(self._add)

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        totals, previous_snapshot = self.totals_of(batch), self._snapshots.latest(
            before=batch_id
        )
        if previous_snapshot:
            sum_exprs = [
                F.sum(name).alias(name) for name in totals.drop(*self.keys).columns
            ]
            totals = (
                totals.unionByName(previous_snapshot.table("totals"))
                .groupBy(*self.keys)
                .agg(*sum_exprs)
            )
        self._snapshots.commit(batch_id, {"totals": totals})
        self._snapshots.expire(before=batch_id - RETAINED_BATCHES)
