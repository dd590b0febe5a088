"""Topic assignment for reviews, with breakdowns by business and by month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    greatest,
    lag,
    lit,
    nvl,
    row_number,
    trunc,
    when,
)

from topicmill.functions.linalg import RELATIVE_TOLERANCE
from topicmill.functions.text import token_buckets
from topicmill.functions.vectors import TOTALS_BUCKET, VECTOR_COLUMNS, entries
from topicmill.operators.centroids import Centroids
from topicmill.operators.corpus import prepare
from topicmill.operators.features import (
    WORD_COUNTS,
    IdfModel,
    TextFeatures,
    hashed_counts,
    with_idf,
)
from topicmill.operators.report import ERROR_EPSILON, zero_if_negligible
from topicmill.operators.terms import top_terms
from topicmill.operators.vectors import vector_means
from topicmill.runtime import cached, materialize, persisted


def score_reviews(
    reviews_df: DataFrame,
    centroids: Centroids,
    extra_cols: Sequence[str] = (),
    features: TextFeatures = WORD_COUNTS,
) -> DataFrame:
    """Return one row per sufficiently long review: ``(review_id, *extra_cols, cluster_id, sq_dist)``.

    TF-IDF ``features`` add ``unseen_words``, the number of words whose buckets are absent from the training corpus.
    Reviews are deduplicated after scoring, so only a few numbers per review are shuffled.
    """
    lines_df = prepare(reviews_df.select("review_id", *extra_cols, "text"))
    score_cols = ["cluster_id", "sq_dist"]
    if features.idf:
        buckets = token_buckets(col("text"), features.num_features)
        lines_df = lines_df.withColumn(
            "unseen_words", features.idf.count_unseen(reviews_df.sparkSession, buckets)
        )
        score_cols.append("unseen_words")
    grouped = centroids.assign(lines_df, features).groupBy("review_id", *extra_cols)
    return grouped.agg(*(F.min(name).alias(name) for name in score_cols))


def predict_labels(lines_df: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Classify each unlabelled line by the nearest mean TF-IDF vector: ``(key_col, label_col, sq_dist)``.

    IDF is fitted on all lines, labelled or not. If no line has a label, the prediction and distance are null.
    """
    with cached(
        hashed_counts(lines_df).select(key_col, label_col, *VECTOR_COLUMNS)
    ) as counts_df:
        idf = IdfModel.fit(counts_df)
        is_labelled = col(label_col).isNotNull()
        # IDF weighting is linear, so it can be applied to the mean counts instead of every line.
        means_df = idf.transform(vector_means(counts_df.filter(is_labelled), label_col))
        centroids = Centroids.from_vectors(
            means_df.withColumnRenamed(label_col, "cluster_id")
        )
        assigned_df = centroids.assign(idf.transform(counts_df.filter(~is_labelled)))
        return materialize(
            assigned_df.select(
                key_col,
                col("cluster_id").alias(label_col),
                zero_if_negligible("sq_dist"),
            )
        )


def topic_mix(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's review distribution over clusters: ``(group_col, cluster_id, n_reviews, share, is_main)``."""
    counts_df = scored_df.groupBy(group_col, "cluster_id").agg(
        count("*").alias("n_reviews")
    )
    group_window = Window.partitionBy(group_col)
    return counts_df.withColumns(
        {
            "share": col("n_reviews") / F.sum("n_reviews").over(group_window),
            "is_main": row_number().over(
                group_window.orderBy(desc("n_reviews"), "cluster_id")
            )
            == 1,
        }
    )


def monthly_trend(scored_df: DataFrame) -> DataFrame:
    """Compute each cluster's volume, share, rating, fit and month-over-month growth by month of ``posted_at``."""
    monthly_df = scored_df.groupBy(
        trunc("posted_at", "month").alias("month_start"), "cluster_id"
    ).agg(
        count("*").alias("n_reviews"),
        avg("stars").alias("mean_stars"),
        avg("sq_dist").alias("mean_sq_dist"),
    )
    cluster_window = Window.partitionBy("cluster_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(cluster_window) == add_months(
        "month_start", -1
    )
    prev_month_count = when(
        is_consecutive, lag("n_reviews").over(cluster_window)
    ).otherwise(0)
    return monthly_df.select(
        "month_start",
        "cluster_id",
        "n_reviews",
        (
            col("n_reviews")
            / F.sum("n_reviews").over(Window.partitionBy("month_start"))
        ).alias("share"),
        "mean_stars",
        "mean_sq_dist",
        (col("n_reviews") - prev_month_count).alias("growth"),
    )


def describe_groups(lines_df: DataFrame, group_col: str) -> DataFrame:
    """Summarize each group of lines as a cluster of TF-IDF vectors: ``(group_col, size, error, terms)``.

    IDF weights, within-group squared errors and top terms are all derived from three integer
    aggregates per group and bucket, which avoids building centroids or shuffling the lines.
    """
    moments_df = (
        hashed_counts(lines_df)
        .select(group_col, entries(tally=True))
        .groupBy(group_col, "bucket")
        .agg(
            count("*").alias("df"),
            F.sum("weight").alias("total"),
            F.sum(col("weight") ** 2).alias("squares"),
        )
    )
    with persisted(moments_df):
        # There is one row per bucket, so the broadcast size is bounded by the number of features.
        idf_df = broadcast(
            with_idf(
                materialize(moments_df.groupBy("bucket").agg(F.sum("df").alias("df")))
            ).drop("df")
        )
        weighted_df = moments_df.join(idf_df, "bucket", "left").withColumn(
            "weight", col("total") * col("idf")
        )
        totals_df = weighted_df.groupBy(group_col).agg(
            F.max(when(col("bucket") == TOTALS_BUCKET, col("df"))).alias("size"),
            F.sum(col("squares") * col("idf") ** 2).alias("sq_lengths"),
            F.sum(col("weight") ** 2).alias("sq_length_of_sum"),
        )
        error = col("sq_lengths") - col("sq_length_of_sum") / col("size")
        is_significant = error >= greatest(
            RELATIVE_TOLERANCE * col("sq_lengths"), lit(ERROR_EPSILON)
        )
        stats_df = totals_df.select(
            group_col, "size", when(is_significant, error).otherwise(0.0).alias("error")
        )
        summary_df = stats_df.join(
            top_terms(weighted_df, lines_df, group_col).drop("weights"),
            group_col,
            "left",
        )
        return materialize(summary_df.withColumn("terms", nvl("terms", array())))
