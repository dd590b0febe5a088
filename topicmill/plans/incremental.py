"""Tables maintained incrementally from the review change feed.

For each review, the change with the latest ``changed_at`` wins, with ties broken by the highest
``change_id``. Any change supersedes the initial load. This ordering is independent of arrival order,
so late, duplicate and replayed changes need no special handling.
"""

import datetime
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from topicmill.operators.centroids import Centroids
from topicmill.operators.corpus import normalize, prepare_reviews
from topicmill.operators.features import (
    WORD_COUNTS,
    document_frequencies,
    with_buckets,
    with_idf,
)
from topicmill.operators.report import fill_missing_clusters
from topicmill.runtime import persisted
from topicmill.sources.snapshots import PART, Snapshot, SnapshotStore

VERSION_COLUMNS = ("changed_at", "change_id")

# Blocks of consecutive review ids are assigned round-robin to a fixed number of partitions, so changes
# to recent reviews affect few partitions. The layout of existing tables depends on both values.
IDS_PER_BLOCK, PARTS = 1 << 16, 4096


def _partition_id() -> Column:
    return expr(f"int(pmod(review_id DIV {IDS_PER_BLOCK}, {PARTS}))")


def _in_affected_partitions(changes: DataFrame) -> Column:
    """Return a filter for the base snapshot partitions that contain a changed review."""
    return col(PART).isin(
        [
            partition
            for (partition,) in changes.select(_partition_id()).distinct().collect()
        ]
    )


def latest_per_review(changes: DataFrame) -> DataFrame:
    """Return the latest row per review. Map-side aggregation collapses hot keys before the shuffle."""
    latest = max_by(
        struct(*changes.drop("review_id").columns), struct(*VERSION_COLUMNS)
    )
    return (
        changes.groupBy("review_id")
        .agg(latest.alias("winner"))
        .select("review_id", "winner.*")
    )


class ReviewTable:
    """A merge-on-read table with one row per review that meets the minimum length.

    Each row holds the cleaned ``text`` or the columns that ``transform`` derives from it.

    A merge writes a delta layer with only the affected reviews. Deleted and too-short reviews are
    written as tombstones, so a late-arriving older change can't restore them. Reads apply the deltas
    to the latest base snapshot, and after ``max_layers`` merges they are compacted into a new base.
    Base snapshots are partitioned, and only partitions affected by changes are ever joined.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_layers: int = 16,
    ):
        self.snapshots = SnapshotStore(spark, folder)
        self._describe = transform
        self._max_layers = max_layers

    def create(self, reviews: DataFrame) -> None:
        """Run the initial load from raw reviews. Does nothing if the table already exists."""
        if self.snapshots.latest() is None:
            initial_metadata = {
                "changed_at": lit(None).cast("timestamp_ntz"),
                "change_id": lit(None).cast("bigint"),
                "live": lit(True),
            }
            self._apply(
                self._describe(prepare_reviews(reviews).withColumns(initial_metadata))
            )

    def merge(self, changes: DataFrame) -> None:
        """Apply change feed rows atomically. An interrupted merge leaves the table unchanged."""
        latest = normalize(
            latest_per_review(
                changes.select("review_id", *VERSION_COLUMNS, "deleted", "text")
            )
        )
        is_live = col("kept") & ~col("deleted")
        text = when(is_live, col("clean_text"))
        self._apply(
            self._describe(
                latest.select(
                    "review_id",
                    text.alias("text"),
                    *VERSION_COLUMNS,
                    is_live.alias("live"),
                )
            )
        )

    def merge_daily(self, feed: DataFrame) -> None:
        """Apply a change feed in daily batches by ``received_at``."""
        for (day,) in sorted(feed.select(to_date("received_at")).distinct().collect()):
            start, end = (
                lit(str(bound)).cast("timestamp_ntz")
                for bound in (day, day + datetime.timedelta(days=1))
            )
            self.merge(
                feed.filter((col("received_at") >= start) & (col("received_at") < end))
            )

    def read(self) -> DataFrame:
        """Return the current rows. ``change_id`` is null for a review that was never changed."""
        return (
            _merge_layers(self._layers(self.snapshots.current()))
            .filter("live")
            .drop("live")
        )

    def stored_for(self, changes: DataFrame) -> DataFrame:
        """Return the current row or tombstone of each review in ``changes``, pruning unaffected partitions."""
        base, *deltas = self._layers(self.snapshots.current())
        layers = [base.filter(_in_affected_partitions(changes)).drop(PART), *deltas]
        return latest_per_review(
            reduce(DataFrame.unionByName, layers).join(
                changes, "review_id", "left_semi"
            )
        )

    def _apply(self, df: DataFrame) -> None:
        self._commit(df)

    def _commit(self, df: DataFrame, **tables: DataFrame) -> None:
        """Commit a new version, compacting if needed, and record the version of its base snapshot as ``base``."""
        latest = self.snapshots.latest()
        version, base_version = (
            (latest.version + 1, latest.facts["base"]) if latest else (0, 0)
        )
        if version - base_version > self._max_layers:
            # Readers may still be using the current base, so only expire older snapshots.
            self.snapshots.expire(before=base_version)
            df = _merge_layers([*self._layers(latest), df])
            base_version = version
        if version == base_version:
            df = df.withColumn(PART, _partition_id()).hint("rebalance", PART)
        self.snapshots.commit(version, {"rows": df, **tables}, base=base_version)

    def _layers(self, latest: Snapshot) -> list[DataFrame]:
        """Return the latest base snapshot followed by its deltas, in commit order."""
        history = self.snapshots.newest_first(before=latest.version + 1)
        since_base = takewhile(
            lambda snapshot: snapshot.version >= latest.facts["base"], history
        )
        return [snapshot.table("rows") for snapshot in since_base][::-1]


def _merge_layers(layers: list[DataFrame]) -> DataFrame:
    """Return the latest row per review across layers. Reviews that were never changed skip the aggregation."""
    base, *deltas = layers
    if not deltas:
        return base.drop(PART)
    changes = reduce(DataFrame.unionByName, deltas)
    is_affected = _in_affected_partitions(changes)
    affected = base.filter(is_affected).drop(PART)
    unaffected = base.filter(~is_affected).drop(PART)
    unchanged = affected.filter(col("change_id").isNull()).join(
        changes.select("review_id"), "review_id", "left_anti"
    )
    latest = latest_per_review(
        changes.unionByName(affected.filter(col("change_id").isNotNull()))
    )
    return unaffected.unionByName(unchanged).unionByName(latest)


class SummarizedTable(ReviewTable, ABC):
    """A review table with a summary that each merge updates incrementally from the changed reviews.

    Rows and summary are committed together. A merge with only stale or duplicate changes commits
    nothing. Until a change is applied, the summary's before and after values are equal.
    """

    def summary(self) -> DataFrame:
        return self.snapshots.current().table("summary")

    @abstractmethod
    def updated_summary(
        self, summary: DataFrame | None, removed: DataFrame, added: DataFrame
    ) -> DataFrame:
        """Return the summary after replacing the ``removed`` rows with the ``added`` rows."""

    def _apply(self, df: DataFrame) -> None:
        latest = self.snapshots.latest()
        with persisted(df):
            if latest is None:
                empty_df = df.limit(0)
                initial_summary = self.updated_summary(
                    None, empty_df, df.filter("live")
                )
                self._commit(
                    df,
                    summary=self.updated_summary(initial_summary, empty_df, empty_df),
                )
                return
            joined = _nest_in_struct(df, "new").join(
                _nest_in_struct(self.stored_for(df), "old"), "review_id", "left"
            )
            new, old = (
                struct(*(col(side)[name].alias(name) for name in VERSION_COLUMNS))
                for side in ("new", "old")
            )
            with persisted(joined.filter(new > old)) as upserts:
                if upserts.count():
                    added = upserts.select("new.*")
                    removed = upserts.select("old.*")
                    summary = self.updated_summary(
                        latest.table("summary"),
                        removed.filter("live"),
                        added.filter("live"),
                    )
                    self._commit(added, summary=summary)


def _nest_in_struct(df: DataFrame, name: str) -> DataFrame:
    return df.select("review_id", struct(*df.columns).alias(name))


class FrequencyTable(SummarizedTable):
    """Document frequencies of the current reviews. Stores each review's buckets so its counts can be retracted."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, lambda lines: with_buckets(lines).drop("text"))

    def updated_summary(
        self, summary: DataFrame | None, removed: DataFrame, added: DataFrame
    ) -> DataFrame:
        contributions = [
            document_frequencies(added).select("bucket", lit(0), "df"),
            document_frequencies(removed).select("bucket", lit(0), -col("df")),
        ]
        if summary is not None:
            contributions.append(
                summary.filter("df_after > 0").select("bucket", "df_after", "df_after")
            )
        combined = reduce(
            DataFrame.union,
            (
                counts.toDF("bucket", "df_before", "df_after")
                for counts in contributions
            ),
        )
        return combined.groupBy("bucket").agg(
            *(F.sum(name).alias(name) for name in ("df_before", "df_after"))
        )

    def idf(self) -> DataFrame:
        """Return ``(bucket, df_before, df_after, idf)``, where before and after refer to the last committed merge."""
        return with_idf(self.summary(), "df_after")


def assignments(centroids: Centroids) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that replaces a review's text with the ``cluster_id`` and ``sq_dist`` of its word counts."""
    return lambda lines: centroids.assign(lines, WORD_COUNTS).drop("text", "cosine")


class AssignmentTable(SummarizedTable):
    """Cluster assignments of the current reviews, with per-cluster size and error, for fixed centroids."""

    MEASURES = ("size_before", "n_entered", "n_left", "error_after")

    def __init__(self, folder: str, centroids: Centroids):
        super().__init__(centroids.spark, folder, assignments(centroids))
        self._centroids = centroids

    def updated_summary(
        self, summary: DataFrame | None, removed: DataFrame, added: DataFrame
    ) -> DataFrame:
        """Return ``(cluster_id, size_before, n_entered, n_left, size_after, error_after)`` for this merge."""
        signed = added.withColumn("sign", lit(1)).unionByName(
            removed.withColumn("sign", lit(-1))
        )
        # An edited review that stays in its cluster counts toward neither n_entered nor n_left.
        net_changes = signed.groupBy("review_id", "cluster_id").agg(
            F.sum("sign").alias("net"),
            F.sum(col("sign") * col("sq_dist")).alias("error"),
        )
        metrics = net_changes.select(
            "cluster_id",
            lit(0),
            (col("net") > 0).cast("int"),
            (col("net") < 0).cast("int"),
            "error",
        ).toDF("cluster_id", *self.MEASURES)
        if summary is not None:
            metrics = metrics.union(
                summary.select(
                    "cluster_id", "size_after", lit(0), lit(0), "error_after"
                )
            )
        totals = metrics.groupBy("cluster_id").agg(
            *(F.sum(name).alias(name) for name in self.MEASURES)
        )
        size_after = col("size_before") + col("n_entered") - col("n_left")
        error_after = when(size_after > 0, greatest("error_after", lit(0.0))).otherwise(
            0.0
        )
        return fill_missing_clusters(totals, self._centroids.ids()).select(
            "cluster_id",
            *self.MEASURES[:3],
            size_after.alias("size_after"),
            error_after.alias("error_after"),
        )
