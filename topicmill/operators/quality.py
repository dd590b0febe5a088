"""Cluster cohesion and separation metrics, exemplar selection and outlier detection.

The inputs are vectors with their assigned ``cluster_id``. Metrics that scan them
several times materialize their result, so cache the input around the call.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    inline,
    lit,
    min_by,
    nvl,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from topicmill.functions.linalg import RELATIVE_TOLERANCE
from topicmill.functions.vectors import VECTOR_COLUMNS, sq_norm
from topicmill.operators.centroids import Centroids, mean_centroids
from topicmill.operators.relational import (
    skew_safe_join,
    with_running_offsets,
    top_n_per_group,
    with_global_aggregates,
)
from topicmill.operators.report import zero_if_negligible
from topicmill.operators.vectors import summarize_copies
from topicmill.runtime import materialize

SCATTER_EPSILON = 1e-3

# Strata per cluster in the silhouette estimate.
FINE_STRATA = 2048
COARSE_STRATA = 96

# Round ratios to this many decimals before ranking, so that floating-point noise doesn't break ties.
_RANKING_DECIMALS = 11


def silhouette(assigned: DataFrame) -> DataFrame:
    """Compute the exact mean silhouette on squared distance: ``(cluster_id, size, silhouette, overall)``.

    A vector's mean squared distance to a cluster's members is its squared distance to their mean
    plus their variance, so no pairwise distances are needed.
    """
    distances = materialize(
        mean_centroids(assigned)
        .with_distances(assigned)
        .select("cluster_id", "distances")
    )
    cluster_stats = distances.groupBy("cluster_id").agg(
        count("*").alias("size"), avg(_own_sq_dist()).alias("variance")
    )
    mean_distances = zip_with(
        "distances",
        "spreads",
        lambda distance, cluster: _mean_distance_struct(
            cluster, distance["sq_dist"] + cluster["variance"]
        ),
    )
    with_stats = distances.withColumns(
        {"members": lit(1), "spreads": _collect_cluster_rows(cluster_stats)}
    )
    per_cluster = _mean_silhouettes(with_stats.withColumn("averages", mean_distances))
    return with_global_aggregates(
        per_cluster, overall=F.sum(col("size") * col("silhouette")) / F.sum("size")
    )


def approx_silhouette(assigned: DataFrame, key: str) -> DataFrame:
    """Estimate the mean silhouette on Euclidean distance: ``(cluster_id, size, silhouette)``. ``key`` must be unique.

    Distances between sparse vectors depend mostly on their norms, so each cluster is stratified by
    norm and each stratum is represented by its middle member. Distances are computed from the
    representatives of fine strata to those of coarse strata, at a cost that doesn't grow with the
    data. A heavily duplicated vector forms its own stratum, and so gets its exact weight.
    """
    deduplicated = summarize_copies(
        assigned.withColumn("length", sq_norm()),
        *(F.min(name).alias(name) for name in (key, "cluster_id", "length"))
    )
    ranked = _rank_in_cluster(deduplicated, ["length", key])
    samples, references = (
        materialize(_select_stratum_representatives(ranked, key, n))
        for n in (FINE_STRATA, COARSE_STRATA)
    )

    def with_vectors(representatives: DataFrame) -> DataFrame:
        return skew_safe_join(
            assigned.select(key, *VECTOR_COLUMNS),
            representatives,
            key,
            spread_by=key,
            how="inner",
        )

    def mean_distance(cluster: Column) -> Column:
        """Compute a sample's weighted mean distance to a cluster's reference vectors.

        References are identified by rank, so each cluster is a contiguous slice of the sample's distances.
        """
        start = array_position(
            "distances.cluster_id", cluster["strata"][0]["rank"]
        ).cast("int")
        weighted = zip_with(
            F.slice("distances.sq_dist", start, size(cluster["strata"])),
            cluster["strata"]["members"],
            lambda sq_dist, members: sqrt(sq_dist) * members,
        )
        return _mean_distance_struct(
            cluster,
            aggregate(weighted, lit(0.0), lambda acc, x: acc + x) / cluster["size"],
        )

    strata = sort_array(collect_list(struct("rank", "members"))).alias("strata")
    reference_centroids = Centroids.from_vectors(
        with_vectors(references).withColumn("cluster_id", col("rank"))
    )
    distances = (
        reference_centroids.with_distances(with_vectors(samples))
        .withColumn(
            "clusters",
            _collect_cluster_rows(references.groupBy("cluster_id", "size").agg(strata)),
        )
        .withColumn("averages", transform("clusters", mean_distance))
    )
    return materialize(_mean_silhouettes(distances))


def _select_stratum_representatives(
    ranked: DataFrame, key: str, num_strata: int
) -> DataFrame:
    """Select the middle vector of each stratum, with the number of ``members`` that it represents.

    Strata narrow towards the vectors with the largest norms, whose distances vary most.
    """
    start = col("above")
    end = col("above") + col("copies") - 1
    first_stratum, last_stratum = (
        floor(num_strata * sqrt(position / col("size"))) for position in (start, end)
    )
    midpoint = (
        col("size")
        * (first_stratum**2 + (first_stratum + 1) ** 2)
        / (2 * num_strata**2)
        - 0.5
    )
    closest = min_by(
        struct(key, "rank"), struct(greatest(start - midpoint, midpoint - end), "rank")
    )
    groups = ranked.groupBy("cluster_id", "size", first_stratum, last_stratum)
    representatives = groups.agg(F.sum("copies").alias("members"), closest.alias("row"))
    return representatives.select("row.*", "cluster_id", "size", "members")


def _mean_distance_struct(cluster: Column, distance: Column) -> Column:
    return struct(
        cluster["cluster_id"].alias("cluster_id"),
        cluster["size"].alias("size"),
        distance.alias("mean"),
    )


def _mean_silhouettes(df: DataFrame) -> DataFrame:
    """Compute the mean silhouette per cluster, weighting each row by ``members``.

    ``averages`` holds a row's mean distance to the members of each cluster.
    """

    def intra_and_inter_distances(mean_distances: Column) -> Column:
        own_cluster = F.filter(
            mean_distances, lambda cluster: cluster["cluster_id"] == col("cluster_id")
        )[0]
        other_clusters = F.filter(
            mean_distances, lambda cluster: cluster["cluster_id"] != col("cluster_id")
        )
        # The vector's distance to itself adds nothing to the sum, but must be excluded from the count.
        intra_distance = try_divide(
            own_cluster["mean"] * own_cluster["size"], own_cluster["size"] - 1
        )
        return struct(
            intra_distance.alias("a"), array_min(other_clusters["mean"]).alias("b")
        )

    distances = df.select(
        "cluster_id",
        "members",
        inline(transform(array("averages"), intra_and_inter_distances)),
    )
    score = nvl(try_divide(col("b") - col("a"), greatest("a", "b")), lit(0.0))
    mean = F.sum(score * col("members")) / F.sum("members")
    return distances.groupBy("cluster_id").agg(
        F.sum("members").alias("size"), mean.alias("silhouette")
    )


def compute_separation(assigned: DataFrame) -> DataFrame:
    """Find each cluster's most overlapping neighbour: ``(cluster_id, scatter, rival_id, overlap, davies_bouldin)``.

    ``scatter`` is the members' mean distance to their centroid. The overlap of two clusters is the sum of
    their scatters divided by the distance between their centroids; the Davies-Bouldin index averages each
    cluster's maximum overlap. With a single cluster, ``rival_id`` is null.
    """
    means = mean_centroids(assigned)
    raw_scatters = (
        means.with_distances(assigned)
        .groupBy("cluster_id")
        .agg(avg(sqrt(_own_sq_dist())).alias("scatter"))
    )
    scatters = materialize(
        raw_scatters.select(
            "cluster_id", zero_if_negligible("scatter", SCATTER_EPSILON)
        )
    )

    def compute_overlap(distance: Column, other: Column) -> Column:
        overlap = try_divide(
            col("scatter") + other["scatter"], sqrt(distance["sq_dist"])
        )
        candidate = struct(
            (-F.round(overlap, _RANKING_DECIMALS)).alias("order"),
            other["cluster_id"].alias("rival_id"),
            overlap.alias("overlap"),
        )
        return when(other["cluster_id"] != col("cluster_id"), candidate)

    centres = (
        means.with_distances(means.vectors())
        .join(scatters, "cluster_id")
        .withColumn("all", _collect_cluster_rows(scatters))
    )
    with_neighbour = centres.withColumn(
        "rival", array_min(zip_with("distances", "all", compute_overlap))
    )
    max_overlaps = with_neighbour.select(
        "cluster_id", "scatter", "rival.rival_id", "rival.overlap"
    )
    return with_global_aggregates(max_overlaps, davies_bouldin=avg("overlap"))


def select_exemplars(assigned: DataFrame, key: str, n: int) -> DataFrame:
    """Select the top ``n`` members per cluster by positive ``cosine``: ``(cluster_id, place, key, cosine)``.

    Identical vectors are deduplicated, keeping the lowest key.
    """
    candidates = summarize_copies(
        assigned.filter(col("cosine") > 0),
        *(F.min(name).alias(name) for name in (key, "cluster_id", "cosine"))
    )
    order_by = [F.round("cosine", _RANKING_DECIMALS).desc(), key]
    return top_n_per_group(candidates, "cluster_id", order_by, n, "place").select(
        "cluster_id", "place", key, "cosine"
    )


def compute_margins(df: DataFrame, key: str) -> DataFrame:
    """Compute each row's assignment margin from its ``distances`` to all centroids.

    Returns ``(key, cluster_id, runner_up_id, margin)``. The margin is 1 minus the ratio of the squared
    distances to the nearest and second-nearest centroids, so it is 0 for a tie. With a single
    centroid the last two columns are null.
    """
    by_distance = sort_array(arrays_zip("distances.sq_dist", "distances.cluster_id"))
    first, second = (get("ranked", index) for index in (0, 1))
    margin = when(second["sq_dist"] == 0, 0.0).otherwise(
        1 - first["sq_dist"] / second["sq_dist"]
    )
    return df.withColumn("ranked", by_distance).select(
        key,
        first["cluster_id"].alias("cluster_id"),
        second["cluster_id"].alias("runner_up_id"),
        margin.alias("margin"),
    )


def find_outliers(assigned: DataFrame, key: str, percentile: int = 99) -> DataFrame:
    """Find the members at or above their cluster's exact ``percentile`` of ``sq_dist``, including ties.

    Returns ``(key, cluster_id, sq_dist, threshold, error_share)``. The percentile comes from a
    range-partitioned sort, so a cluster never has to fit in one task.
    """
    scores = materialize(assigned.select(key, "cluster_id", "sq_dist"))
    ranked = _rank_in_cluster(
        scores.groupBy("cluster_id", "sq_dist").agg(count("*").alias("copies")),
        ["sq_dist"],
    )
    is_in_tail = col("above") * 100 <= col("size") * (100 - percentile)
    thresholds = ranked.groupBy("cluster_id").agg(
        F.min(when(is_in_tail, col("sq_dist"))).alias("threshold"),
        F.sum(col("copies") * col("sq_dist")).alias("error"),
    )
    is_outlier = (col("sq_dist") > 0) & (
        col("sq_dist") >= col("threshold") * (1 - RELATIVE_TOLERANCE)
    )
    outliers = skew_safe_join(
        scores, materialize(thresholds), "cluster_id", spread_by=key
    ).filter(is_outlier)
    error_share = col("sq_dist") / col("error")
    return outliers.select(
        key, "cluster_id", "sq_dist", "threshold", error_share.alias("error_share")
    )


def _collect_cluster_rows(per_cluster: DataFrame) -> Column:
    """Return a scalar subquery that collects one row per cluster into an array sorted by cluster_id."""
    row = struct("cluster_id", *per_cluster.drop("cluster_id").columns)
    return per_cluster.agg(sort_array(collect_list(row))).scalar()


def _own_sq_dist() -> Column:
    """Extract the squared distance to a vector's assigned cluster from ``distances``."""
    return F.filter(
        "distances", lambda distance: distance["cluster_id"] == col("cluster_id")
    )[0]["sq_dist"]


def _rank_in_cluster(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Rank rows within their clusters, weighting each row by ``copies``.

    Adds a ``rank`` that increases across all clusters, the ``size`` of the row's cluster, and the
    number of its members ranked ``above`` the row.
    """
    ranked = with_running_offsets(
        df, ["cluster_id", *order_by], "copies"
    ).withColumnRenamed("offset", "rank")
    end = col("rank") + col("copies")
    cluster_bounds = ranked.groupBy("cluster_id").agg(
        F.sum("copies").alias("size"), F.max(end).alias("cluster_end")
    )
    joined = skew_safe_join(
        ranked, materialize(cluster_bounds), "cluster_id", spread_by="rank"
    )
    return joined.withColumn("above", col("cluster_end") - end)
