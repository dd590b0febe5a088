"""Streaming jobs that score word-count vectors against fixed centroids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, to_date, try_divide, when
from pyspark.sql.streaming import DataStreamWriter

from topicmill.functions.vectors import VECTOR_COLUMNS, fingerprint
from topicmill.operators.centroids import Centroids
from topicmill.operators.corpus import prepare_changes
from topicmill.operators.features import WORD_COUNTS, hashed_counts
from topicmill.operators.relational import with_global_aggregates
from topicmill.operators.report import fill_missing_clusters, sizes_and_errors
from topicmill.plans.incremental import ReviewTable, assignments
from topicmill.streaming.common import (
    RunningTotalsJob,
    StreamingJob,
    deduplicate_stream,
)

LATE_AFTER_HOURS = 24


class AssignmentStream(StreamingJob):
    """Maintains a table of the current cluster assignment for every review in the change feed.

    The merge is idempotent, so the streaming query can be stateless.
    """

    def __init__(self, centroids: Centroids, base_path: str):
        super().__init__(centroids.spark, base_path)
        self._table = ReviewTable(
            self.spark, f"{base_path}/assignments", assignments(centroids)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self._table.merge(batch_df)
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "review_id", "change_id", "cluster_id", "sq_dist"
        )


class DailyTopicStream(RunningTotalsJob):
    """Counts changes per cluster and event-time day.

    Daily totals are never finalized: a late change is added to its event day and counted as late.
    Lateness is derived from ``changed_at`` and ``received_at``, so unlike a watermark it is
    independent of micro-batch boundaries.
    """

    keys = ("event_day", "cluster_id")

    def __init__(self, centroids: Centroids, base_path: str):
        super().__init__(centroids.spark, base_path)
        self.centroids = centroids

    def fresh(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            prepare_changes(stream_df, ["changed_at", "received_at"]), ["change_id"]
        )

    def totals_of(self, batch_df: DataFrame) -> DataFrame:
        is_late = col("received_at") > col("changed_at") + expr(
            f"INTERVAL {LATE_AFTER_HOURS} HOURS"
        )
        scored_df = self.centroids.assign(batch_df, WORD_COUNTS)
        return scored_df.groupBy(
            to_date("changed_at").alias("event_day"), "cluster_id"
        ).agg(
            count_if(~is_late).alias("n_on_time"),
            count_if(is_late).alias("n_late"),
            F.sum(when(~is_late, col("sq_dist"))).alias("error"),
        )

    def read(self) -> DataFrame:
        """Return ``(event_day, cluster_id, n_on_time, n_late, mean_sq_dist)``; the mean is over on-time changes."""
        return (
            self.totals()
            .withColumn("mean_sq_dist", try_divide("error", "n_on_time"))
            .drop("error")
        )


class ClusterTotalStream(RunningTotalsJob):
    """Maintains cluster sizes and errors over a stream of corpus lines, deduplicating identical vectors."""

    keys = ("cluster_id",)

    def __init__(self, centroids: Centroids, base_path: str):
        super().__init__(centroids.spark, base_path)
        self.centroids = centroids

    def fresh(self, stream_df: DataFrame) -> DataFrame:
        vectors_df = (
            hashed_counts(stream_df)
            .withColumn("fingerprint", fingerprint())
            .select("fingerprint.*", *VECTOR_COLUMNS)
        )
        return deduplicate_stream(vectors_df, vectors_df.drop(*VECTOR_COLUMNS).columns)

    def totals_of(self, batch_df: DataFrame) -> DataFrame:
        return sizes_and_errors(self.centroids.assign(batch_df))

    def read(self) -> DataFrame:
        """Return ``(cluster_id, size, error, wsse)``, including empty clusters."""
        return with_global_aggregates(
            fill_missing_clusters(self.totals(), self.centroids.ids()),
            wsse=F.sum("error"),
        )
