"""Deterministic sampling of distinct vectors as the initial centroids of a run."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    posexplode,
    sort_array,
    struct,
)

from topicmill.functions.text import random_sort_key, is_sampled
from topicmill.operators.centroids import Centroids
from topicmill.operators.features import TextFeatures
from topicmill.operators.relational import with_global_row_number
from topicmill.operators.vectors import distinct_vectors, summarize_copies
from topicmill.operators.views import View
from topicmill.runtime import materialize

# Use a top-k scan for up to this many seeds, and a distributed sort above that.
_TOP_K_SEEDS = 10_000

# The initial sample has about this many candidate rows per seed.
_OVERSAMPLING_FACTOR = 32


class TooFewVectors(ValueError):
    """Raised when there are fewer distinct vectors than clusters."""


def deduplicate_candidates(vectors_df: DataFrame, sort_key: Column) -> DataFrame:
    """Deduplicate vectors, keeping the minimum ``sort_key`` of each as ``draw``."""
    return distinct_vectors(vectors_df, F.min(sort_key).alias("draw"))


def take_first_vectors(distinct_df: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` rows with the lowest ``draw``, adding a 1-based ``cluster_id``."""
    if k > _TOP_K_SEEDS:
        return with_global_row_number(distinct_df, ["draw"], "cluster_id").filter(
            col("cluster_id") <= k
        )
    row_struct = struct("draw", *distinct_df.drop("draw").columns)
    top_k_df = (
        distinct_df.orderBy("draw")
        .limit(k)
        .agg(sort_array(collect_list(row_struct)).alias("rows"))
    )
    return top_k_df.select(posexplode("rows")).select(
        "col.*", (col("pos") + 1).cast("bigint").alias("cluster_id")
    )


def _iter_candidate_samples(
    input_df: DataFrame, sort_key: Column, k: int
) -> Iterator[DataFrame]:
    """Yield progressively larger samples of the rows with the lowest ``random_sort_key``, ending with all rows.

    Deduplicating every vector would shuffle the whole table. Keys are uniformly distributed, so only rows
    below a low threshold are deduplicated, and the threshold is raised until there are enough.
    """
    fraction = _OVERSAMPLING_FACTOR * k / max(input_df.count(), 1)
    while 0 < fraction < 1:
        yield input_df.filter(is_sampled(sort_key, fraction))
        fraction *= _OVERSAMPLING_FACTOR
    yield input_df


def sample_centroids_up_to(
    vectors_df: DataFrame, sort_key: Column, k: int
) -> Centroids:
    """Initialize up to ``k`` centroids from the first distinct vectors, ordered by a ``random_sort_key``."""
    for sample_df in _iter_candidate_samples(vectors_df, sort_key, k):
        if (
            len(
                centroids := Centroids.from_vectors(
                    take_first_vectors(deduplicate_candidates(sample_df, sort_key), k)
                )
            )
            == k
        ):
            break
    return centroids


def sample_seed_lines(
    lines_df: DataFrame, features: TextFeatures, key_col: str, k: int
) -> DataFrame:
    """Select the first ``k`` lines with distinct vectors, ordered by their text's ``random_sort_key``, then ``key_col``.

    Only candidate lines are vectorized. Returns ``(cluster_id, key_col, buckets, weights)``.
    """
    sort_key = random_sort_key(col("text"))
    for sample_df in _iter_candidate_samples(lines_df, sort_key, k):
        seeds_df = materialize(
            take_first_vectors(
                deduplicate_candidates(
                    features.transform(sample_df), struct(sort_key, key_col)
                ),
                k,
            )
        )
        if (num_distinct := seeds_df.count()) == k:
            break
    require_vectors(num_distinct, k)
    return seeds_df.select("cluster_id", f"draw.{key_col}", "buckets", "weights")


def sample_initial_centroids(
    vectors_df: DataFrame, sort_key: Column, k: int
) -> Centroids:
    """Like ``sample_centroids_up_to``, but raise ``TooFewVectors`` if fewer than ``k`` distinct vectors exist."""
    if k > _TOP_K_SEEDS:
        require_vectors(summarize_copies(vectors_df).count(), k)
    centroids = sample_centroids_up_to(vectors_df, sort_key, k)
    require_vectors(len(centroids), k)
    return centroids


def sample_centroids_per_view(
    vectors_df: DataFrame, views: Sequence[View], k: int
) -> list[Centroids]:
    """Initialize each view's centroids from its first ``k`` rows by ``draw``, using one shared candidate sample.

    Vectors must be distinct within each view. Raises ``TooFewVectors`` if any view has fewer than ``k``.
    """
    for sample_df in _iter_candidate_samples(vectors_df, col("draw"), k):
        candidates_df = materialize(sample_df)
        if (
            min_count := min(
                candidates_df.agg(
                    *(count_if(view.includes()) for view in views)
                ).first()
            )
        ) >= k:
            break
    require_vectors(min_count, k)
    return [
        Centroids.from_vectors(take_first_vectors(view.of(candidates_df), k))
        for view in views
    ]


def require_vectors(num_distinct: int, k: int) -> None:
    if num_distinct < k:
        raise TooFewVectors(
            f"{k} clusters need {k} different vectors, but there are only {num_distinct}"
        )
