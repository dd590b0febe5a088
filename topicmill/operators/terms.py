"""Mappings between terms and hash buckets: the corpus dictionary, top terms and hash collisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lit,
    min_by,
    nvl,
    sort_array,
    struct,
    when,
)

from topicmill.functions.text import NUM_FEATURES, bucket_of, tokens
from topicmill.operators.relational import (
    skew_safe_join,
    create_local_df,
    top_n_per_group,
)
from topicmill.runtime import materialize

TOP_TERMS = 10

# Relative tolerance for treating weights as equal, since floating-point sums depend on summation order.
WEIGHT_TOLERANCE = 1e-11


def term_buckets(
    lines_df: DataFrame,
    num_features: int = NUM_FEATURES,
    filter_df: DataFrame | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build the dictionary ``(*within, term, bucket, occurrences)``, limited to the buckets in ``filter_df`` if given."""
    terms_df = lines_df.select(*within, explode(tokens(col("text"))).alias("term"))
    bucket = bucket_of(col("term"), num_features)
    if filter_df is not None:
        # Safe to broadcast: there are at most num_features distinct buckets.
        buckets_df = broadcast(
            filter_df.select("bucket")
            .filter(col("bucket").between(0, num_features - 1))
            .distinct()
        )
        terms_df = terms_df.join(buckets_df, bucket == col("bucket"), "left_semi")
    counts_df = terms_df.groupBy(*within, "term").count()
    return counts_df.select(
        *within, "term", bucket.alias("bucket"), col("count").alias("occurrences")
    )


def bucket_terms(dictionary_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Label each bucket with its most frequent term (smallest on ties): ``(*within, bucket, term, n_terms)``."""
    top_term = min_by("term", struct(-col("occurrences"), "term"))
    return dictionary_df.groupBy(*within, "bucket").agg(
        top_term.alias("term"), count("*").alias("n_terms")
    )


def top_buckets(
    weights_df: DataFrame,
    by: str = "cluster_id",
    n: int = TOP_TERMS,
    keep_ties: bool = False,
) -> DataFrame:
    """Rank the positive weights of each group in ``(by, bucket, weight)``, adding ``term_rank``.

    By default, return the ``n`` largest distinct weights, each with its lowest bucket. With ``keep_ties``,
    buckets of equal weight are ranked separately, lowest bucket first. A group has at most one
    row per bucket, so its window partition is bounded by the number of features.
    """
    weight = col("weight")
    rank_window = Window.partitionBy(by).orderBy(weight.desc(), "bucket")
    is_new_rank = nvl(
        weight < lag(weight).over(rank_window) * (1 - WEIGHT_TOLERANCE), lit(True)
    )
    dense_ranked_df = (
        weights_df.filter(weight > 0)
        .withColumn("steps_down", is_new_rank)
        .withColumn("term_rank", count_if("steps_down").over(rank_window).cast("int"))
        .filter(col("term_rank") <= n)
    )
    if keep_ties:
        ranked_df = top_n_per_group(
            dense_ranked_df, by, ["term_rank", "bucket"], n, "term_rank"
        )
    else:
        ranked_df = dense_ranked_df.groupBy(by, "term_rank").agg(
            F.min("bucket").alias("bucket"), F.max(weight).alias("weight")
        )
    return ranked_df.select(by, "term_rank", "bucket", "weight")


def top_terms(
    weights_df: DataFrame,
    lines_df: DataFrame,
    by: str = "cluster_id",
    n: int = TOP_TERMS,
    keep_ties: bool = False,
    num_features: int = NUM_FEATURES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Map each group's ``top_buckets`` to terms: ``(by, terms, weights)``, in descending weight order.

    All buckets are labelled in a single scan of the lines. A bucket that no token hashes to is labelled "".
    If ``by`` is a struct, a group's labels come only from lines that match it on the ``within`` fields.
    """
    top_df = materialize(top_buckets(weights_df, by, n, keep_ties))
    labels_df = bucket_terms(
        term_buckets(lines_df, num_features, top_df, within), within
    )
    labels_df = materialize(
        labels_df.select(struct(*within, "bucket").alias("entry"), "term")
    )
    keyed_df = top_df.withColumn(
        "entry", struct(*(col(by)[name].alias(name) for name in within), "bucket")
    )
    labelled_df = skew_safe_join(keyed_df, labels_df, "entry", spread_by=by).fillna(
        {"term": ""}
    )
    ranked_df = labelled_df.groupBy(by).agg(
        sort_array(collect_list(struct("term_rank", "term", "weight"))).alias("top")
    )
    return ranked_df.select(
        by, col("top.term").alias("terms"), col("top.weight").alias("weights")
    )


def distinctive_terms(assigned_lines_df: DataFrame, n: int = TOP_TERMS) -> DataFrame:
    """Find the ``n`` most over-represented tokens in each cluster.

    ``score`` is the fraction of the cluster's lines that contain the token, minus the same fraction for all
    other lines. Returns ``(cluster_id, term_rank, term, lines_in, lines_out, score)``.
    """
    # Add an empty sentinel token to every line. Its counts give the number of lines inside and outside each cluster.
    line_terms = array_union(tokens(col("text")), array(lit("")))
    grouped = assigned_lines_df.select(
        "cluster_id", explode(line_terms).alias("term")
    ).groupBy("cluster_id", "term")
    lines_out = F.sum("lines_in").over(Window.partitionBy("term")) - col("lines_in")
    counts_df = materialize(
        grouped.agg(count("*").alias("lines_in")).withColumn("lines_out", lines_out)
    )
    sizes_df = counts_df.filter(col("term") == "").select(
        "cluster_id",
        col("lines_in").cast("decimal(18,0)").alias("size"),
        greatest("lines_out", lit(1)).cast("decimal(18,0)").alias("rest"),
    )
    # Rank by the score's exact numerator so floating-point rounding can't break ties.
    numerator = col("lines_in") * col("rest") - col("lines_out") * col("size")
    scored_df = skew_safe_join(
        counts_df.filter(col("term") != ""), sizes_df, "cluster_id", spread_by="term"
    ).withColumn("lead", numerator)
    top_df = top_n_per_group(
        scored_df.filter("lead > 0"),
        "cluster_id",
        [desc("lead"), "term"],
        n,
        "term_rank",
    )
    score = col("lead").cast("double") / (col("size") * col("rest")).cast("double")
    return top_df.select(
        "cluster_id", "term_rank", "term", "lines_in", "lines_out", score.alias("score")
    )


def collision_audit(
    dictionary_df: DataFrame, feature_sizes: Sequence[int]
) -> DataFrame:
    """Measure hash collisions in smaller feature spaces, whose sizes must divide the dictionary's number of features.

    ``colliding_terms`` counts the terms that share a slot with another term. ``hidden_occurrences`` sums the
    occurrences of all terms except the most frequent one in each slot.
    """
    buckets_df = dictionary_df.groupBy("bucket").agg(
        count("*").alias("terms"),
        F.sum("occurrences").alias("total"),
        F.max("occurrences").alias("top"),
    )
    slots_df = (
        buckets_df.withColumn("num_features", explode(lit(list(feature_sizes))))
        .groupBy("num_features", col("bucket") % col("num_features"))
        .agg(
            F.sum("terms").alias("terms"),
            (F.sum("total") - F.max("top")).alias("hidden"),
        )
    )
    audit_df = slots_df.groupBy("num_features").agg(
        F.sum("terms").alias("n_terms"),
        count("*").alias("used_slots"),
        F.sum(when(col("terms") > 1, col("terms"))).alias("colliding_terms"),
        F.sum("hidden").alias("hidden_occurrences"),
    )
    sizes_df = create_local_df(
        dictionary_df.sparkSession,
        [(size,) for size in feature_sizes],
        "num_features int",
    )
    return sizes_df.join(audit_df, "num_features", "left").fillna(0)
