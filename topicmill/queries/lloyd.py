"""Jobs that run Lloyd's algorithm on lines, numeric vectors, businesses and cities, and compare runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from topicmill.functions.linalg import COSINE
from topicmill.functions.text import random_sort_key
from topicmill.functions.vectors import VECTOR_COLUMNS, dense
from topicmill.operators.corpus import prepare_reviews
from topicmill.operators.features import IdfModel, TextFeatures, hashed_counts
from topicmill.operators.lloyd import Lloyd
from topicmill.operators.relational import skew_safe_join
from topicmill.operators.report import zero_if_negligible
from topicmill.operators.seeding import sample_initial_centroids, deduplicate_candidates
from topicmill.operators.vectors import embedding_vectors, vector_means
from topicmill.plans import selection, topic_structure
from topicmill.plans.clustering import Mode, Run, cluster_each_group
from topicmill.plans.resumable import resume_lloyd, run_lloyd
from topicmill.queries.inputs import (
    DOC_VECTOR_DIMS,
    EMBEDDING_DIMS,
    ITERATIONS,
    LLOYD_CLUSTERS,
    MODEL_CLUSTERS,
    corpus_lines,
    doc_vectors,
    load_start_centroids,
    line_tfidf,
    raw_reviews,
)
from topicmill.runtime import cached, materialize, new_shared_path
from topicmill.sources.sinks import write_table
from topicmill.sources.tables import read_table

COUNTS_RUN = Run(Mode.LLOYD_COUNTS, LLOYD_CLUSTERS, ITERATIONS)
TFIDF_RUN = Run(Mode.LLOYD_TFIDF, LLOYD_CLUSTERS, ITERATIONS)

ELBOW_CLUSTER_COUNTS = (1, 2, 3, 5, 8, 12)
RESTART_SEEDS = range(42, 47)
EMBEDDING_CLUSTERS = 10
MAX_ITERATIONS_UNTIL_STABLE = 50
PAUSE_AFTER_ITERATIONS = 3
FOLDS = 5
LATENT_DIMENSIONS = 20
FINE_TOPICS = 32


def lloyd_from_given_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refine the predefined centroids on all lines' TF-IDF vectors, save them, and return the cluster assignments."""
    with cached(line_tfidf(spark, data_dir).drop("text")) as vectors:
        centroids = (
            Lloyd(ITERATIONS)
            .fit(vectors, load_start_centroids(spark, data_dir))
            .centroids
        )
        write_table(
            centroids.table(), output or new_shared_path(spark, "refined-centroids")
        )
        return materialize(
            centroids.assign(vectors).select(
                "line_id", "cluster_id", zero_if_negligible("sq_dist")
            )
        )


def resume_lloyd_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop a TF-IDF run after three iterations, resume it from its checkpoint, and return the final centroids."""
    lines = corpus_lines(spark, data_dir)
    checkpoint_dir = output or new_shared_path(spark, "lloyd-state")
    run_lloyd(lines, checkpoint_dir, TFIDF_RUN, stop_after=PAUSE_AFTER_ITERATIONS)
    return resume_lloyd(lines, checkpoint_dir).entries()


def cosine_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lines by the cosine similarity of their TF-IDF vectors, ignoring vector magnitude."""
    lines = corpus_lines(spark, data_dir)
    unit_vectors = (
        TextFeatures.tfidf(lines, unit_length=True)
        .transform(lines)
        .filter(size("buckets") > 0)
    )
    with cached(
        unit_vectors.select(
            "line_id", random_sort_key(col("text")).alias("draw"), *VECTOR_COLUMNS
        )
    ) as vectors:
        initial_centroids = sample_initial_centroids(
            vectors, col("draw"), LLOYD_CLUSTERS
        )
        centroids = Lloyd(ITERATIONS, COSINE).fit(vectors, initial_centroids).centroids
        return materialize(
            centroids.assign(vectors, metric=COSINE).select(
                "line_id", "cluster_id", "cosine"
            )
        )


def lloyd_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight clusters to the numeric vectors, stopping when no assignment changes or after 50 iterations."""
    with cached(doc_vectors(spark, data_dir)) as vectors:
        initial_centroids = sample_initial_centroids(
            vectors, random_sort_key(col("vec_id")), MODEL_CLUSTERS
        )
        clustering = Lloyd(MAX_ITERATIONS_UNTIL_STABLE, count_moves=True).fit(
            vectors, initial_centroids
        )
    centroids = clustering.centroids.vectors().select(
        "cluster_id", dense(DOC_VECTOR_DIMS).alias("centroid")
    )
    return centroids.join(clustering.totals(), "cluster_id").withColumn(
        "rounds", lit(clustering.iterations)
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters to the deduplicated dense embeddings, then assign each embedding to a cluster."""
    vectors = embedding_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", EMBEDDING_DIMS
    )
    with cached(
        deduplicate_candidates(vectors, random_sort_key(col("vec_id")))
    ) as distinct_vectors:
        initial_centroids = sample_initial_centroids(
            distinct_vectors, col("draw"), EMBEDDING_CLUSTERS
        )
        centroids = Lloyd(ITERATIONS).fit(distinct_vectors, initial_centroids).centroids
    return centroids.assign(vectors).select(
        "vec_id", "cluster_id", zero_if_negligible("sq_dist")
    )


def cluster_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses by the mean TF-IDF vector of their reviews, weighting each business equally."""
    reviews = prepare_reviews(
        raw_reviews(spark, data_dir, having="business_id"), ["business_id"]
    )
    with cached(
        hashed_counts(reviews).select("business_id", *VECTOR_COLUMNS)
    ) as counts:
        # IDF weighting is linear, so apply it to the mean counts instead of to every review.
        with cached(
            IdfModel.fit(counts).transform(vector_means(counts, "business_id"))
        ) as business_vectors:
            centroids = (
                Lloyd(ITERATIONS)
                .fit(business_vectors, load_start_centroids(spark, data_dir))
                .centroids
            )
            assignments = centroids.assign(business_vectors).withColumnRenamed(
                "size", "n_reviews"
            )
            return materialize(
                assignments.select(
                    "business_id",
                    "n_reviews",
                    "cluster_id",
                    zero_if_negligible("sq_dist"),
                )
            )


def lloyd_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit up to five topic clusters per city, with separate IDF weights and centroids for each city."""
    cities = read_table(spark, data_dir, "businesses").select("business_id", "city")
    reviews_with_city = skew_safe_join(
        raw_reviews(spark, data_dir, having="business_id"),
        cities,
        "business_id",
        spread_by="review_id",
    )
    reviews = prepare_reviews(
        reviews_with_city.filter(col("city").isNotNull()), ["city"]
    )
    return cluster_each_group(
        reviews, "city", "review_id", LLOYD_CLUSTERS, ITERATIONS
    ).drop(*VECTOR_COLUMNS)


def lloyd_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace WSSE, reassignments and cluster sizes to check whether the word-count run converges in 20 iterations."""
    return selection.convergence_trace(corpus_lines(spark, data_dir), COUNTS_RUN)


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of TF-IDF runs with 1 to 12 clusters, for choosing k by the elbow method."""
    return selection.elbow_curve(
        corpus_lines(spark, data_dir),
        Mode.LLOYD_TFIDF,
        ELBOW_CLUSTER_COUNTS,
        ITERATIONS,
    )


def best_of_restarts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare TF-IDF runs across five random seeds, and save the centroids of the best run."""
    summary, best_centroids = selection.compare_restarts(
        corpus_lines(spark, data_dir), TFIDF_RUN, RESTART_SEEDS
    )
    write_table(
        best_centroids.table(), output or new_shared_path(spark, "best-centroids")
    )
    return summary


def compare_counts_and_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between the word-count and TF-IDF clusterings of the corpus."""
    return selection.compare_weightings(
        corpus_lines(spark, data_dir), LLOYD_CLUSTERS, ITERATIONS
    )


def split_largest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's TF-IDF cluster, plus a subcluster for lines in the largest cluster."""
    return selection.split_largest(corpus_lines(spark, data_dir), TFIDF_RUN)


def cross_validate_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stability and held-out fit of the five TF-IDF topics with 5-fold cross-validation."""
    return selection.cross_validate(corpus_lines(spark, data_dir), TFIDF_RUN, FOLDS)


def latent_topic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each line's TF-IDF vector onto the top 20 latent components, and fit five clusters in that space."""
    lines = corpus_lines(spark, data_dir)
    return topic_structure.cluster_in_latent_space(
        lines, "line_id", LATENT_DIMENSIONS, LLOYD_CLUSTERS, ITERATIONS
    )


def merge_topics_bottom_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agglomeratively merge 32 fine-grained topics into a labelled tree, with the total error after each merge."""
    return topic_structure.merge_topics(
        corpus_lines(spark, data_dir), FINE_TOPICS, ITERATIONS
    )


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word-count and TF-IDF topic coherence, based on the co-occurrence of each topic's top ten terms."""
    return selection.compare_coherence(
        corpus_lines(spark, data_dir), [COUNTS_RUN, TFIDF_RUN]
    )
