"""Individual k-means and reporting steps, most of which use the predefined initial centroids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, nvl, sqrt

from topicmill.operators import terms
from topicmill.operators.features import WORD_COUNTS, TextFeatures
from topicmill.operators.relational import with_global_aggregates
from topicmill.operators.report import (
    cluster_totals,
    distinct_members,
    fill_missing_clusters,
    nest_report,
)
from topicmill.operators.seeding import sample_seed_lines
from topicmill.operators.vectors import distinct_vectors, vector_sums
from topicmill.plans.clustering import Mode
from topicmill.queries.inputs import (
    LLOYD_CLUSTERS,
    corpus_lines,
    load_start_centroids,
    line_counts,
    line_tfidf,
    assign_lines_by_counts,
)
from topicmill.runtime import materialize, new_shared_path
from topicmill.sources.reports import read_report, write_report


def sample_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample five distinct word-count vectors to initialize Lloyd's algorithm."""
    return sample_seed_lines(
        corpus_lines(spark, data_dir), WORD_COUNTS, "line_id", LLOYD_CLUSTERS
    )


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean and squared distances from each line's TF-IDF vector to each initial centroid."""
    lines = corpus_lines(spark, data_dir)
    distances = load_start_centroids(spark, data_dir).with_distances(
        lines, TextFeatures.tfidf(lines)
    )
    return distances.select("line_id", inline("distances")).withColumn(
        "dist", sqrt("sq_dist")
    )


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line to the nearest initial centroid using word-count vectors."""
    return assign_lines_by_counts(spark, data_dir).select(
        "line_id", "cluster_id", "sq_dist"
    )


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each initial centroid once, to the mean of its cluster's distinct word-count vectors."""
    centroids = load_start_centroids(spark, data_dir)
    return centroids.moved_to_means(
        centroids.assign(distinct_vectors(line_counts(spark, data_dir)))
    ).entries()


def reassign_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's cluster before and after one Lloyd iteration on TF-IDF vectors."""
    initial = load_start_centroids(spark, data_dir)
    lines = corpus_lines(spark, data_dir)
    features = TextFeatures.tfidf(lines)
    updated = initial.moved_to_means(
        initial.assign(distinct_vectors(features.transform(lines)))
    )
    reassigned = updated.assign(
        initial.assign(lines, features).withColumnRenamed("cluster_id", "previous_id"),
        features,
    )
    cluster_changed = col("previous_id") != col("cluster_id")
    return reassigned.select(
        "line_id", "previous_id", "cluster_id", cluster_changed.alias("moved")
    )


def cluster_sizes_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster size, error and WSSE for the initial centroids, with and without deduplicating vectors."""
    centroids = load_start_centroids(spark, data_dir)
    totals = (
        distinct_members(centroids.assign(line_counts(spark, data_dir)))
        .groupBy("cluster_id")
        .agg(
            F.sum("copies").alias("size"),
            F.sum(col("copies") * col("sq_dist")).alias("error"),
            count("*").alias("distinct_size"),
            F.sum("sq_dist").alias("distinct_error"),
        )
    )
    filled_totals = fill_missing_clusters(totals, centroids.ids())
    return with_global_aggregates(
        filled_totals, wsse=F.sum("error"), distinct_wsse=F.sum("distinct_error")
    ).select(
        "cluster_id",
        "size",
        "error",
        "wsse",
        "distinct_size",
        "distinct_error",
        "distinct_wsse",
    )


def cluster_vector_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the TF-IDF vectors of the lines assigned to each initial centroid."""
    return vector_sums(
        load_start_centroids(spark, data_dir).assign(line_tfidf(spark, data_dir)),
        "cluster_id",
    )


def top_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten distinct word counts per cluster, keeping the lowest bucket on ties."""
    sums = vector_sums(
        load_start_centroids(spark, data_dir).assign(line_counts(spark, data_dir)),
        "cluster_id",
    )
    return terms.top_buckets(sums).withColumn("weight", col("weight").cast("bigint"))


def cluster_terms_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms per cluster by summed TF-IDF, without deduplicating tied weights."""
    centroids = load_start_centroids(spark, data_dir)
    sums = vector_sums(centroids.assign(line_tfidf(spark, data_dir)), "cluster_id")
    top_terms = terms.top_terms(sums, corpus_lines(spark, data_dir), keep_ties=True)
    array_columns = (nvl(name, array()).alias(name) for name in ("terms", "weights"))
    return (
        centroids.ids()
        .join(top_terms, "cluster_id", "left")
        .select("cluster_id", *array_columns)
    )


def nested_cluster_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``report.json`` for the initial centroids using word counts, then read it back."""
    path = f"{output or new_shared_path(spark, 'report')}/report.json"
    centroids = load_start_centroids(spark, data_dir)
    totals = cluster_totals(
        distinct_members(centroids.assign(line_counts(spark, data_dir))),
        centroids.ids(),
    )
    top_terms = terms.top_terms(centroids.entries(), corpus_lines(spark, data_dir))
    write_report(nest_report(Mode.LLOYD_COUNTS.algorithm, totals, top_terms), path)
    return read_report(spark, path)
