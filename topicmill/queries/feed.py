"""Idempotent jobs that incrementally update stored tables from the review change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicmill.plans.incremental import AssignmentTable, FrequencyTable, ReviewTable
from topicmill.queries.inputs import load_start_centroids, raw_reviews
from topicmill.runtime import new_shared_path
from topicmill.sources.tables import read_table


def merge_feed_into_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge review inserts, updates and deletes into the corpus table in daily batches, and return the table."""
    table = ReviewTable(spark, output or new_shared_path(spark, "corpus-table"))
    table.create(raw_reviews(spark, data_dir))
    table.merge_daily(read_table(spark, data_dir, "review_feed"))
    return table.read().select("review_id", col("text").alias("line"), "change_id")


def update_idf_from_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update IDF from only the changed reviews, and return it with the old and new document frequencies."""
    table = FrequencyTable(spark, output or new_shared_path(spark, "frequency-table"))
    table.create(raw_reviews(spark, data_dir))
    table.merge(read_table(spark, data_dir, "review_feed"))
    return table.idf()


def refresh_clusters_from_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed and return each cluster's added and removed review counts, new size and new error."""
    table = AssignmentTable(
        output or new_shared_path(spark, "assignment-table"),
        load_start_centroids(spark, data_dir),
    )
    table.create(raw_reviews(spark, data_dir))
    table.merge(read_table(spark, data_dir, "review_feed"))
    return table.summary()
