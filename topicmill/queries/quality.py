"""Quality metrics and diagnostics for the corpus clusters formed by the predefined initial centroids."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators import quality, terms
from topicmill.operators.features import WORD_COUNTS
from topicmill.operators.relational import skew_safe_join
from topicmill.queries.inputs import (
    corpus_lines,
    load_start_centroids,
    line_tfidf,
    assign_lines_by_counts,
)
from topicmill.runtime import cached, materialize
from topicmill.sources.tables import read_table

EXEMPLARS_PER_CLUSTER = 5


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette score per TF-IDF cluster and overall, using squared Euclidean distance."""
    with cached(_assign_lines_by_tfidf(spark, data_dir).drop("text")) as assignments:
        return quality.silhouette(assignments)


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette score per TF-IDF cluster, using Euclidean distance."""
    with cached(_assign_lines_by_tfidf(spark, data_dir).drop("text")) as assignments:
        return quality.approx_silhouette(assignments, "line_id")


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TF-IDF cluster's most overlapping cluster (a merge candidate) and the Davies-Bouldin index."""
    with cached(_assign_lines_by_tfidf(spark, data_dir).drop("text")) as assignments:
        return quality.compute_separation(assignments)


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most representative lines of each TF-IDF cluster, for manual labelling."""
    exemplars = materialize(
        quality.select_exemplars(
            _assign_lines_by_tfidf(spark, data_dir), "line_id", EXEMPLARS_PER_CLUSTER
        )
    )
    exemplars_with_text = skew_safe_join(
        read_table(spark, data_dir, "corpus_lines"),
        exemplars,
        "line_id",
        spread_by="line_id",
        how="inner",
    )
    return exemplars_with_text.select(*exemplars.columns, "text")


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1% of lines farthest from the centroid in each word-count cluster, with their share of its error."""
    return quality.find_outliers(assign_lines_by_counts(spark, data_dir), "line_id")


def assignment_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's two nearest centroids by word counts, to identify ambiguous assignments."""
    distances = load_start_centroids(spark, data_dir).with_distances(
        corpus_lines(spark, data_dir), WORD_COUNTS
    )
    return quality.compute_margins(distances, "line_id")


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms that best distinguish each word-count cluster from the rest of the corpus."""
    return terms.distinctive_terms(assign_lines_by_counts(spark, data_dir))


def _assign_lines_by_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_start_centroids(spark, data_dir).assign(line_tfidf(spark, data_dir))
