"""Analyze relationships between topics with dimensionality reduction and hierarchical clustering."""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, nvl

from topicmill.functions.linalg import RELATIVE_TOLERANCE, CentroidMatrix
from topicmill.functions.text import random_sort_key
from topicmill.functions.vectors import VECTOR_COLUMNS, sq_norm
from topicmill.operators.centroids import Centroids
from topicmill.operators.directions import compute_truncated_svd, project
from topicmill.operators.features import TextFeatures
from topicmill.operators.lloyd import Lloyd
from topicmill.operators.relational import create_local_df
from topicmill.operators.report import (
    ERROR_EPSILON,
    totals_and_sums,
    zero_if_negligible,
)
from topicmill.operators.seeding import sample_initial_centroids, sample_centroids_up_to
from topicmill.operators.terms import top_terms
from topicmill.operators.vectors import to_sparse
from topicmill.plans.clustering import Corpus, Mode
from topicmill.runtime import cached, materialize

# Merges whose costs are within this relative tolerance are treated as tied.
MERGE_COST_TOLERANCE = 1e-9

# Number of buckets per block when computing dot products of the per-cluster vector sums.
_BUCKETS_PER_RANGE = 1 << 14


def cluster_in_latent_space(
    lines: DataFrame, key_col: str, dimensions: int, k: int, iterations: int
) -> DataFrame:
    """Project the TF-IDF vectors with truncated SVD, and cluster the lines in the reduced space.

    Returns ``(key_col, sq_norm, coords, cluster_id, sq_dist)``. Lines are not deduplicated, and initial
    centroids come from the same lines as in mode T. ``sq_norm`` is the squared norm before projection.
    """
    features = TextFeatures.tfidf(lines)
    with cached(
        features.transform(lines).select(
            key_col, random_sort_key(col("text")).alias("draw"), *VECTOR_COLUMNS
        )
    ) as vectors:
        initial_centroids = sample_initial_centroids(vectors, col("draw"), k)
        components = compute_truncated_svd(
            vectors, features.idf.weighted_buckets, dimensions
        )
        projected = materialize(
            project(
                vectors.select(key_col, sq_norm().alias("sq_norm"), *VECTOR_COLUMNS),
                components,
            )
        )
    initial_centroids = Centroids.from_vectors(
        to_sparse(project(initial_centroids.vectors(), components), "coords")
    )
    with cached(
        to_sparse(projected.withColumn("values", col("coords")), "values")
    ) as points:
        assigned = (
            Lloyd(iterations)
            .fit(points, initial_centroids, np.arange(dimensions))
            .centroids.assign(points)
        )
        return materialize(
            assigned.select(
                *projected.columns, "cluster_id", zero_if_negligible("sq_dist")
            )
        )


@dataclass
class _Node:
    """A node in the topic hierarchy, with the ids of its leaf clusters."""

    leaves: list[int]
    size: int
    error: float
    wsse: float | None = None
    parent_id: int | None = None

    @property
    def reported_error(self) -> float:
        return self.error if self.error >= ERROR_EPSILON else 0.0


def merge_topics(lines: DataFrame, k: int, iterations: int) -> DataFrame:
    """Find up to ``k`` topics in mode T, then repeatedly merge the pair that adds the least error (Ward's method).

    Returns ``(node_id, parent_id, size, error, wsse, terms)``. Leaves keep their cluster ids, and merged nodes
    are numbered from ``k + 1``. ``wsse`` is the total error of the topics remaining after a node's merge.
    Merging needs only the cluster sizes and the dot products of their vector sums, not the corpus.
    """
    spark, mode = lines.sparkSession, Mode.LLOYD_TFIDF
    with Corpus(lines) as corpus:
        members = corpus.members(mode)
        centroids = sample_centroids_up_to(members, col("draw"), k)
        if centroids:
            centroids = (
                Lloyd(iterations)
                .fit(members, centroids, corpus.buckets(mode))
                .centroids
            )
        with_sq_norms = centroids.assign(members).withColumn("sq_dist", sq_norm())
        totals, sums = totals_and_sums(with_sq_norms, centroids.ids())
    nodes = _build_ward_tree(
        totals.filter("size > 0").collect(), _products(sums, k), k + 1
    )
    centroids.discard()

    node_leaves = [
        (node_id, leaf_id) for node_id, node in nodes.items() for leaf_id in node.leaves
    ]
    weights = sums.join(
        broadcast(
            create_local_df(spark, node_leaves, "node_id bigint, cluster_id bigint")
        ),
        "cluster_id",
    )
    terms = top_terms(
        weights.groupBy("node_id", "bucket").agg(F.sum("weight").alias("weight")),
        lines,
        by="node_id",
    )
    rows = [
        (node_id, node.parent_id, node.size, node.reported_error, node.wsse)
        for node_id, node in nodes.items()
    ]
    tree = create_local_df(
        spark,
        rows,
        "node_id bigint, parent_id bigint, size bigint, error double, wsse double",
    )
    return tree.join(terms, "node_id", "left").select(
        *tree.columns, nvl("terms", array()).alias("terms")
    )


def _products(sums: DataFrame, k: int) -> np.ndarray:
    """Return the Gram matrix (pairwise dot products) of the per-cluster vector sums, indexed by cluster id."""

    def compute_block_products(entries: pa.Table) -> pa.Table:
        matrix = CentroidMatrix.from_entries(entries)
        flat_indices = np.add.outer(
            matrix.ids.to_numpy() * (k + 1), matrix.ids.to_numpy()
        )
        return pa.table(
            {
                "cell": flat_indices.ravel(),
                "product": (matrix.weights @ matrix.weights.T).ravel(),
            }
        )

    blocks = sums.withColumn("range", expr(f"bucket DIV {_BUCKETS_PER_RANGE}")).groupBy(
        "range"
    )
    partial_products = blocks.applyInArrow(
        compute_block_products, "cell bigint, product double"
    )
    flat_indices, totals = (
        partial_products.groupBy("cell").sum("product").toArrow().columns
    )
    gram_matrix = np.zeros((k + 1, k + 1))
    gram_matrix.put(flat_indices.to_numpy(), totals.to_numpy())
    return gram_matrix


def _build_ward_tree(
    leaves: list[tuple[int, int, float]], gram_matrix: np.ndarray, first_id: int
) -> dict[int, _Node]:
    """Return the Ward linkage tree's nodes by id, given each leaf's id, size and sum of squared norms."""
    nodes = {}
    for leaf_id, size, sq_norm_sum in sorted(leaves):
        error = sq_norm_sum - gram_matrix[leaf_id, leaf_id] / size
        nodes[leaf_id] = _Node(
            [leaf_id], size, error if error > RELATIVE_TOLERANCE * sq_norm_sum else 0.0
        )

    def compute_merge_cost(left: _Node, right: _Node) -> float:
        coeffs = np.zeros(len(gram_matrix))
        coeffs[left.leaves], coeffs[right.leaves] = 1 / left.size, -1 / right.size
        return (
            max(coeffs @ gram_matrix @ coeffs, 0.0)
            * left.size
            * right.size
            / (left.size + right.size)
        )

    active_nodes = dict(nodes)
    for node_id in range(first_id, first_id + len(leaves) - 1):
        costs = {
            (i, j): compute_merge_cost(nodes[i], nodes[j])
            for i, j in itertools.combinations(active_nodes, 2)
        }
        cost_threshold = min(costs.values()) * (1 + MERGE_COST_TOLERANCE)
        pair = min(pair for pair, cost in costs.items() if cost <= cost_threshold)
        left, right = map(active_nodes.pop, pair)
        merged = _Node(
            left.leaves + right.leaves,
            left.size + right.size,
            left.error + right.error + costs[pair],
        )
        left.parent_id = right.parent_id = node_id
        nodes[node_id] = active_nodes[node_id] = merged
        merged.wsse = sum(node.reported_error for node in active_nodes.values())
    return nodes
