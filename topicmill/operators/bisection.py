"""Bisecting k-means for high-dimensional vectors, keeping large centroids in shared storage.

The algorithm follows MLlib, which collects all dense centroids on every iteration. Here each split runs
Lloyd's algorithm on its node's vectors, and all splits at the same level share their scans.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from topicmill.functions.linalg import CentroidMatrix
from topicmill.functions.vectors import VECTOR_COLUMNS
from topicmill.operators.blocks import StoredMatrix, loaded
from topicmill.operators.centroids import Centroids
from topicmill.operators.distances import StoredPlan
from topicmill.operators.lloyd import Clustering, Lloyd
from topicmill.operators.views import View
from topicmill.runtime import cached

ROOT_ID = 1

# Node IDs double at each level and must fit in a long.
_MAX_LEVELS = 62

# Maximum per-bucket offset of the initial child centroids from their parent, as a fraction of the parent's norm.
_SPLIT_PERTURBATION = 1e-4

# A dense vector over the active buckets, or a reference to one in shared storage.
Centre = np.ndarray | StoredMatrix


class Node(NamedTuple):
    """A node of the cluster tree, with its centroid over the active buckets."""

    centre: Centre
    size: int
    error: float


def build_centroids(
    spark: SparkSession, centres: dict[int, Centre], buckets: np.ndarray
) -> Centroids:
    """Build ``Centroids`` over ``buckets`` from a mapping of node ID to centre."""
    ids = sorted(centres)
    sorted_centres = [centres[node_id] for node_id in ids]
    return _derive_centroids(
        spark,
        sorted_centres,
        ids,
        buckets,
        lambda rows: np.array(
            [_load_centre_weights(centre) for centre in sorted_centres[rows]]
        ),
    )


@contextmanager
def grow_by_levels(
    vectors: DataFrame,
    buckets: np.ndarray,
    k: int,
    iterations: int,
    seed: int,
    with_node: Callable[[Centroids, frozenset[int]], DataFrame],
) -> Iterator[dict[int, Node]]:
    """Grow the tree level by level for up to ``k - 1`` splits and yield its nodes, keyed by ID.

    If a level has more divisible clusters than remaining splits, the largest are split. ``with_node`` takes
    the current centroids and their IDs and returns the vectors with the ``node`` each is assigned to by
    traversing the tree. Stored centroids are deleted when the context exits.
    """
    spark = vectors.sparkSession
    directions = _java_random_rows(seed, len(buckets))
    cleanup = ExitStack()

    def register_cleanup(centroids: Centroids) -> Centroids:
        cleanup.callback(centroids.discard)
        return centroids

    def split_nodes(parent_ids: list[int]) -> list[Clustering]:
        initial_centroids = [
            register_cleanup(
                _init_child_centroids(
                    spark, node_id, nodes[node_id].centre, next(directions), buckets
                )
            )
            for node_id in parent_ids
        ]
        if len(nodes) == 1:
            assignment_ctx = nullcontext(
                vectors.select(*VECTOR_COLUMNS, lit(ROOT_ID).alias("node"))
            )
        else:
            tree = register_cleanup(
                build_centroids(
                    spark,
                    {node_id: node.centre for node_id, node in nodes.items()},
                    buckets,
                )
            )
            # Without caching, each task would need two Python workers: one to traverse the tree and one to scan.
            assignment_ctx = cached(with_node(tree, frozenset(nodes)))
        views = [View(col("node") == node_id) for node_id in parent_ids]
        with assignment_ctx as assigned_vectors:
            return Lloyd(iterations).fit_many(
                assigned_vectors, initial_centroids, buckets, views
            )

    with cleanup:
        root_fit = Lloyd(1).fit(
            vectors,
            build_centroids(spark, {ROOT_ID: np.zeros(len(buckets))}, buckets),
            buckets,
        )
        nodes = {
            ROOT_ID: Node(
                *_extract_centres(register_cleanup(root_fit.centroids), buckets),
                *root_fit.last.sizes,
                *root_fit.last.errors
            )
        }
        frontier, remaining_splits = [ROOT_ID], k - 1
        for _ in range(_MAX_LEVELS):
            parent_ids = [
                node_id
                for node_id in frontier
                if nodes[node_id].error > np.finfo(float).eps * nodes[node_id].size
            ]
            if len(parent_ids) > remaining_splits:
                parent_ids = sorted(
                    parent_ids, key=lambda node_id: -nodes[node_id].size
                )[:remaining_splits]
            if not parent_ids:
                break
            frontier, remaining_splits = [], remaining_splits - len(parent_ids)
            for parent_id, fit in sorted(zip(parent_ids, split_nodes(parent_ids))):
                # The final centroids are the means of the second-to-last assignment.
                sizes, child_ids, centres = (
                    fit.history[-2].sizes,
                    [2 * parent_id, 2 * parent_id + 1],
                    register_cleanup(fit.centroids),
                )
                if all(sizes):
                    nodes.update(
                        zip(
                            child_ids,
                            map(
                                Node,
                                _extract_centres(centres, buckets),
                                sizes,
                                fit.last.errors,
                            ),
                        )
                    )
                    frontier += child_ids
        yield nodes


def _init_child_centroids(
    spark: SparkSession,
    parent_id: int,
    centre: Centre,
    direction: np.ndarray,
    buckets: np.ndarray,
) -> Centroids:
    """Initialize two child centroids by perturbing the parent centroid in opposite directions."""

    def compute_weights(rows: slice) -> np.ndarray:
        parent_weights = _load_centre_weights(centre)
        perturbation = _SPLIT_PERTURBATION * np.linalg.norm(parent_weights) * direction
        return np.array([parent_weights - perturbation, parent_weights + perturbation])[
            rows
        ]

    return _derive_centroids(
        spark, [centre], [2 * parent_id, 2 * parent_id + 1], buckets, compute_weights
    )


def _derive_centroids(
    spark: SparkSession,
    source_centres: list[Centre],
    ids: list[int],
    buckets: np.ndarray,
    weights_fn: Callable[[slice], np.ndarray],
) -> Centroids:
    """Build centroids with ``weights_fn``, running it on executors if any source centre is in shared storage."""
    if any(isinstance(centre, StoredMatrix) for centre in source_centres):
        return Centroids.made_by_tasks(spark, pa.array(ids), buckets, weights_fn)
    return Centroids.from_matrix(
        spark, CentroidMatrix(pa.array(ids), buckets, weights_fn(slice(None)))
    )


def _extract_centres(centroids: Centroids, buckets: np.ndarray) -> list[Centre]:
    if isinstance(centroids.plan, StoredPlan):
        return [centroids.plan.stored.slice(row, 1) for row in range(len(centroids))]
    return list(centroids.collected().at(buckets))


def _load_centre_weights(centre: Centre) -> np.ndarray:
    return centre if isinstance(centre, np.ndarray) else loaded(centre).weights[0]


def _java_random_rows(seed: int, length: int) -> Iterator[np.ndarray]:
    """Yield rows of random doubles matching ``java.util.Random``, so a seed gives the same sequence as in MLlib."""
    multiplier = 0x5DEECE66D
    increment = 11
    mask = (1 << 48) - 1
    powers = np.cumprod(np.full(2 * length, multiplier, np.uint64))
    offsets = increment * (np.cumsum(powers) - powers + 1)
    state = (seed ^ multiplier) & mask
    while True:
        states = (powers * state + offsets) & mask
        state = int(states[-1])
        yield ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2.0**53
