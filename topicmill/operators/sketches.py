"""Approximate aggregates from mergeable sketches. Only the sketches are shuffled, never the words or distances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    sqrt,
)

from topicmill.functions.text import bucket_of, tokens

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# A quantile's rank error is at most the cluster size divided by this value.
QUANTILE_ACCURACY = 10_000


def vocabulary_growth(lines_df: DataFrame, period_col: str) -> DataFrame:
    """Compute each period's exact word count, plus approximate per-period and cumulative distinct counts.

    Returns ``(period_col, n_words, period_terms, total_terms, total_buckets)``.
    """
    words_df = lines_df.select(period_col, explode(tokens(col("text"))).alias("word"))
    sketches_df = words_df.groupBy(period_col).agg(
        count("*").alias("n_words"),
        hll_sketch_agg("word", HLL_LOG_REGISTERS).alias("terms"),
        hll_sketch_agg(bucket_of(col("word")), HLL_LOG_REGISTERS).alias("buckets"),
    )

    def estimate_cumulative_distinct(sketch_col: str) -> Column:
        """Estimate the running distinct count. The unpartitioned window holds only a few kilobytes per calendar period."""
        return hll_sketch_estimate(
            hll_union_agg(sketch_col).over(Window.orderBy(period_col))
        )

    return sketches_df.select(
        period_col,
        "n_words",
        hll_sketch_estimate("terms").alias("period_terms"),
        estimate_cumulative_distinct("terms").alias("total_terms"),
        estimate_cumulative_distinct("buckets").alias("total_buckets"),
    )


def distance_quantiles(
    assigned_df: DataFrame, quantiles: dict[str, float]
) -> DataFrame:
    """Return each cluster's ``size`` and one column per named approximate quantile of its unsquared distances."""
    estimates = percentile_approx(
        sqrt("sq_dist"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    clusters_df = assigned_df.groupBy("cluster_id").agg(
        count("*").alias("size"), estimates.alias("estimates")
    )
    quantile_cols = (
        col("estimates")[i].alias(name) for i, name in enumerate(quantiles)
    )
    return clusters_df.select("cluster_id", "size", *quantile_cols)


def frequent_terms(
    assigned_lines_df: DataFrame, share: float = 0.005, slack: float = 0.001
) -> DataFrame:
    """Return each cluster's frequent terms: ``(cluster_id, term, occurrences, n_words)``.

    Includes every term whose relative frequency in the cluster is at least ``share``, and none below
    ``share - slack``. The count error is less than ``slack / 2`` of the cluster's word count.
    """
    if not 0 < slack < share:
        raise ValueError(f"slack must lie between 0 and share, not {slack}")
    # A frequent-items sketch tracking m items has a count error below 3.5 / m of the total word count.
    heavy_hitters = expr(
        f"approx_top_k(word, {int(1 / (share - slack)) + 1}, {int(8 / slack)})"
    )
    words_df = assigned_lines_df.select(
        "cluster_id", explode(tokens(col("text"))).alias("word")
    )
    clusters_df = words_df.groupBy("cluster_id").agg(
        heavy_hitters.alias("heaviest"), count("*").alias("n_words")
    )
    candidates_df = clusters_df.select(
        "cluster_id", inline("heaviest").alias("term", "occurrences"), "n_words"
    )
    return candidates_df.filter(
        col("occurrences") >= (share - slack / 2) * col("n_words")
    )
