"""Backfills that replay a full table through each streaming job, restarting the job between input batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, unix_date

from topicmill.queries.inputs import corpus_lines, load_start_centroids
from topicmill.runtime import new_shared_path
from topicmill.sources.tables import read_table
from topicmill.streaming.common import StreamingJob
from topicmill.streaming.corpus import CorpusStream, FrequencyStream
from topicmill.streaming.kmeans import StreamingKMeans
from topicmill.streaming.replay import replay_table
from topicmill.streaming.topics import (
    AssignmentStream,
    ClusterTotalStream,
    DailyTopicStream,
)


def stream_prepare_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build corpus lines from incoming JSON review files, deduplicating identical records."""
    job = CorpusStream(spark, output or new_shared_path(spark, "corpus-stream"))
    return replay_table(
        job, read_table(spark, data_dir, "review_dump"), col("dump_id"), text="payload"
    )


def stream_cluster_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute cluster sizes, errors and WSSE over the distinct vectors in incoming corpus files."""
    job = ClusterTotalStream(
        load_start_centroids(spark, data_dir),
        output or new_shared_path(spark, "totals-stream"),
    )
    return replay_table(job, corpus_lines(spark, data_dir), col("line_id"), text="text")


def stream_document_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute document frequencies and IDF weights over the texts in the change feed."""
    return _replay_feed(
        FrequencyStream(spark, output or new_shared_path(spark, "frequency-stream")),
        data_dir,
    )


def stream_assign_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current topic assignment for each review in the change feed."""
    job = AssignmentStream(
        load_start_centroids(spark, data_dir),
        output or new_shared_path(spark, "assignment-stream"),
    )
    return _replay_feed(job, data_dir)


def stream_daily_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute on-time and late change counts and mean squared distance per topic and event date."""
    job = DailyTopicStream(
        load_start_centroids(spark, data_dir),
        output or new_shared_path(spark, "daily-stream"),
    )
    return _replay_feed(job, data_dir)


def stream_kmeans_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the initial centroids from the change feed, applying one k-means step with decay per day."""
    job = StreamingKMeans(
        load_start_centroids(spark, data_dir),
        output or new_shared_path(spark, "kmeans-stream"),
    )
    return _replay_feed(job, data_dir)


def _replay_feed(job: StreamingJob, data_dir: str) -> DataFrame:
    return replay_table(
        job,
        read_table(job.spark, data_dir, "review_feed"),
        unix_date(to_date("received_at")),
    )
