"""Streaming k-means over the change feed, with one centroid update per arrival day."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, nvl, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from topicmill.functions.vectors import TOTALS_BUCKET, entries
from topicmill.operators.centroids import Centroids
from topicmill.operators.corpus import prepare_changes
from topicmill.operators.features import hashed_counts
from topicmill.runtime import persisted
from topicmill.sources.snapshots import Snapshot, SnapshotStore
from topicmill.streaming.common import (
    RETAINED_BATCHES,
    StreamingJob,
    deduplicate_stream,
)

# Snapshot version = batch_id * _DAYS_PER_BATCH + index of the day within the batch.
_DAYS_PER_BATCH = 100_000


class StreamingKMeans(StreamingJob):
    """Updates each centroid to the weighted mean of itself and the day's newly assigned vectors.

    Each centroid starts with mass 1. Every day its mass is multiplied by ``decay`` to down-weight older
    data, then increased by the number of new members. All documents for a day are assigned using the
    start-of-day centroids, so the result is independent of micro-batch boundaries. A late change that
    arrives after a later day has started counts towards that later day.

    A state snapshot is committed after each day. It has one row per cluster and bucket, with the
    current ``weight`` and ``mass``, and the start-of-day weight in ``opening``.
    """

    def __init__(
        self, initial_centroids: Centroids, base_path: str, decay: float = 0.5
    ):
        if not 0 < decay <= 1:
            raise ValueError(f"decay must be above 0 and at most 1, not {decay}")
        super().__init__(initial_centroids.spark, base_path)
        self.decay = decay
        self._start = initial_centroids
        self._snapshots = SnapshotStore(
            initial_centroids.spark, f"{base_path}/centroids"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        documents_df = deduplicate_stream(
            prepare_changes(stream_df, ["received_at"]), ["change_id"]
        )
        return documents_df.writeStream.foreachBatch(self._absorb)

    def read(self) -> DataFrame:
        """Return ``(cluster_id, bucket, weight, mass)`` for every non-zero weight of the current centroids."""
        return (
            self._state(self._snapshots.latest()).filter("weight != 0").drop("opening")
        )

    def _state(self, snapshot: Snapshot | None) -> DataFrame:
        if snapshot:
            return snapshot.table("centroids")
        return self._start.table().withColumns(
            {"opening": col("weight"), "mass": lit(1.0)}
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the snapshot that precedes it, so replaying the batch is idempotent."""
        first_version = batch_id * _DAYS_PER_BATCH
        snapshot = self._snapshots.latest(before=first_version)
        last_snapshot_day = None
        if snapshot:
            last_snapshot_day = datetime.date.fromisoformat(snapshot.facts["day"])
            self._snapshots.expire(
                before=snapshot.version - RETAINED_BATCHES * _DAYS_PER_BATCH
            )
        effective_day = greatest(
            to_date("received_at"), lit(last_snapshot_day).cast("date")
        )
        with persisted(
            hashed_counts(batch_df.select(effective_day.alias("day"), "text")).drop(
                "text"
            )
        ) as vectors_df:
            for day_index, (day,) in enumerate(
                sorted(vectors_df.select("day").distinct().collect())
            ):
                state_df = self._state(snapshot)
                if day != last_snapshot_day:
                    state_df = state_df.withColumns(
                        {"opening": col("weight"), "mass": col("mass") * self.decay}
                    )
                updated_df = _add_members(
                    state_df, vectors_df.filter(col("day") == day)
                )
                snapshot = self._snapshots.commit(
                    first_version + day_index, {"centroids": updated_df}, day=str(day)
                )


def _add_members(state_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    day_start_centroids = Centroids.from_table(
        state_df.select("cluster_id", "bucket", col("opening").alias("weight"))
    )
    new_entries_df = (
        day_start_centroids.assign(vectors_df)
        .select("cluster_id", entries(tally=True))
        .withColumnRenamed("weight", "added")
    )
    merged_df = (
        state_df.unionByName(new_entries_df, allowMissingColumns=True)
        .groupBy("cluster_id", "bucket")
        .agg(
            *(
                nvl(F.sum(name), lit(0.0)).alias(name)
                for name in ("opening", "weight", "mass", "added")
            )
        )
    )
    cluster_window = Window.partitionBy("cluster_id")
    mass = F.max("mass").over(cluster_window)
    n_added = F.sum(
        when(col("bucket") == TOTALS_BUCKET, col("added")).otherwise(0.0)
    ).over(cluster_window)
    new_weight = when(
        n_added > 0, (mass * col("weight") + col("added")) / (mass + n_added)
    ).otherwise(col("weight"))
    updated_df = merged_df.select(
        "cluster_id",
        "bucket",
        new_weight.alias("weight"),
        "opening",
        (mass + n_added).alias("mass"),
    )
    return updated_df.filter(col("bucket") != TOTALS_BUCKET)
