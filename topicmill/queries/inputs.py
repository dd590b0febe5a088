"""Input loaders and settings shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.centroids import Centroids
from topicmill.operators.features import WORD_COUNTS, TextFeatures, hashed_counts
from topicmill.operators.vectors import numeric_vectors
from topicmill.sources.tables import read_table_repartitioned, read_table

LLOYD_CLUSTERS = 5
MODEL_CLUSTERS = 8
ITERATIONS = 20

DOC_VECTOR_DIMS = 32
EMBEDDING_DIMS = 64


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_repartitioned(spark, data_dir, "corpus_lines")


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus lines with their word-count vectors."""
    return hashed_counts(corpus_lines(spark, data_dir))


def line_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus lines with their TF-IDF vectors."""
    lines = corpus_lines(spark, data_dir)
    return TextFeatures.tfidf(lines).transform(lines)


def raw_reviews(
    spark: SparkSession, data_dir: str, having: str | None = None
) -> DataFrame:
    """Load the reviews, optionally dropping rows where the column named by ``having`` is null."""
    reviews = read_table_repartitioned(spark, data_dir, "reviews")
    return reviews.filter(reviews[having].isNotNull()) if having else reviews


def doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the numeric document vectors, dropping malformed rows."""
    return numeric_vectors(
        read_table_repartitioned(spark, data_dir, "doc_vectors"), DOC_VECTOR_DIMS
    )


def load_start_centroids(spark: SparkSession, data_dir: str) -> Centroids:
    """Load the initial centroids predefined by an analyst."""
    return Centroids.from_table(read_table(spark, data_dir, "start_centroids"))


def assign_lines_by_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each corpus line to the nearest initial centroid using word-count vectors."""
    return load_start_centroids(spark, data_dir).assign(
        corpus_lines(spark, data_dir), WORD_COUNTS
    )
