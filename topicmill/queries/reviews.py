"""Topic analysis of the raw reviews by review, business, category and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from topicmill.operators import sketches
from topicmill.operators.agreement import with_purity_and_nmi
from topicmill.operators.corpus import prepare_reviews
from topicmill.operators.features import WORD_COUNTS, TextFeatures
from topicmill.operators.relational import skew_safe_join
from topicmill.operators.reviews import (
    describe_groups,
    monthly_trend,
    predict_labels,
    score_reviews,
    topic_mix,
)
from topicmill.queries.inputs import corpus_lines, load_start_centroids, raw_reviews
from topicmill.runtime import cached, new_shared_path
from topicmill.sources.sinks import write_table
from topicmill.sources.tables import read_table

RADIUS_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def label_reviews_by_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all reviews with IDF weights fitted on the corpus and write them partitioned by cluster."""
    corpus_features = TextFeatures.tfidf(corpus_lines(spark, data_dir))
    labelled = score_reviews(
        raw_reviews(spark, data_dir),
        load_start_centroids(spark, data_dir),
        features=corpus_features,
    )
    output_dir = output or new_shared_path(spark, "labelled-reviews")
    return write_table(labelled, output_dir, partition_by="cluster_id", replace=True)


def business_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's topic distribution and flag its dominant topic."""
    mix = topic_mix(_score_business_reviews(spark, data_dir), "business_id")
    enriched = mix.join(
        read_table(spark, data_dir, "businesses"), "business_id", "left"
    )
    return enriched.select(
        "business_id", "cluster_id", "business_name", "n_reviews", "share", "is_main"
    )


def cluster_category_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare topic clusters with business categories using counts, purity and normalized mutual information."""
    # Pre-aggregate by business so that heavily reviewed businesses don't skew the join.
    business_counts = (
        _score_business_reviews(spark, data_dir)
        .groupBy("business_id", "cluster_id")
        .count()
    )
    categories = read_table(spark, data_dir, "businesses").filter(
        col("category").isNotNull()
    )
    grouped = business_counts.join(categories, "business_id").groupBy(
        "cluster_id", "category"
    )
    return with_purity_and_nmi(
        grouped.agg(F.sum("count").alias("n_reviews")),
        "cluster_id",
        "category",
        "n_reviews",
    )


def monthly_topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's monthly review count, share, mean rating and mean squared distance."""
    reviews = raw_reviews(spark, data_dir, having="posted_at")
    return monthly_trend(
        score_reviews(
            reviews, load_start_centroids(spark, data_dir), ["posted_at", "stars"]
        )
    )


def business_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, squared error and the top ten terms per business, treating its reviews as one cluster."""
    reviews = prepare_reviews(
        raw_reviews(spark, data_dir, having="business_id"), ["business_id"]
    )
    with cached(reviews.drop("review_id")) as cached_reviews:
        return describe_groups(cached_reviews, "business_id")


def predict_review_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a business category for uncategorized reviews using the nearest category centroid."""
    reviews = prepare_reviews(raw_reviews(spark, data_dir), ["business_id"])
    categories = read_table(spark, data_dir, "businesses").select(
        "business_id", "category"
    )
    return predict_labels(
        skew_safe_join(reviews, categories, "business_id", spread_by="review_id"),
        "review_id",
        "category",
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct terms per month, along with cumulative distinct terms and hash buckets."""
    reviews = prepare_reviews(
        raw_reviews(spark, data_dir, having="posted_at"), ["posted_at"]
    )
    growth = sketches.vocabulary_growth(
        reviews.withColumn("month_start", trunc("posted_at", "month")), "month_start"
    )
    return growth.withColumnRenamed("period_terms", "month_terms")


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's radius as the p50, p90 and p99 of its reviews' distances to the centroid."""
    scored = score_reviews(
        raw_reviews(spark, data_dir), load_start_centroids(spark, data_dir)
    )
    return sketches.distance_quantiles(scored, RADIUS_QUANTILES)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that make up roughly 0.5% or more of each cluster's text, with estimated counts."""
    reviews = prepare_reviews(raw_reviews(spark, data_dir))
    return sketches.frequent_terms(
        load_start_centroids(spark, data_dir).assign(reviews, WORD_COUNTS)
    )


def _score_business_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = raw_reviews(spark, data_dir, having="business_id")
    return score_reviews(
        reviews, load_start_centroids(spark, data_dir), ["business_id"]
    )
