"""k-means|| and bisecting k-means, built on Spark MLlib.

MLlib stores dense centres, so vectors are first reindexed to the buckets in use. Model size depends
on the cluster count and the feature space, not on the row count. Cache the vectors before fitting.
"""

from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel, KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    col,
    element_at,
    get,
    inline,
    lit,
    shiftleft,
    shiftright,
    when,
)

from topicmill.functions.batches import reindex_buckets
from topicmill.functions.linalg import (
    COSINE,
    EUCLIDEAN,
    CentroidMatrix,
    validate_metric,
)
from topicmill.functions.text import DEFAULT_SEED, MAX_FEATURES
from topicmill.functions.vectors import VECTOR_COLUMNS, VectorSource, fingerprint
from topicmill.operators.bisection import (
    ROOT_ID,
    Centre,
    Node,
    build_centroids,
    grow_by_levels,
)
from topicmill.operators.centroids import Centroids, mean_centroids
from topicmill.operators.lloyd import Lloyd
from topicmill.operators.relational import create_local_df
from topicmill.operators.report import ERROR_EPSILON, cluster_totals
from topicmill.operators.seeding import take_first_vectors
from topicmill.operators.vectors import (
    buckets_in_use,
    distinct_vectors,
    summarize_copies,
)
from topicmill.runtime import (
    MAX_FITTED_CELLS,
    cached,
    new_shared_path,
    persisted,
    get_size_limit,
)
from topicmill.sources.filesystem import FileSystem

# MLlib compares all candidate centres pairwise on a single machine.
MAX_CLUSTERS = 10_000

# Use MLlib to build a tree only if the centres it collects across all iterations total at most this many values.
MAX_COLLECTED_CELLS = 1 << 24


class ModelTooLarge(ValueError):
    """Raised when the requested centres would not fit on a single machine, which MLlib requires."""


def fit_kmeans(
    vectors: DataFrame,
    k: int,
    iterations: int = 20,
    seed: int = DEFAULT_SEED,
    metric: str = EUCLIDEAN,
    buckets: np.ndarray | None = None,
) -> Centroids:
    """Fit k-means on all rows, including duplicates, and return centres numbered from 1.

    Returns fewer than ``k`` centres if there are fewer than ``k`` distinct vectors.
    With ``COSINE`` the vectors must have norm 1 or 0. Passing the ``buckets`` in use saves a scan.
    MLlib only initializes the centres. ``Lloyd`` runs the iterations, as MLlib would collect all centres in each.
    """
    _check_arguments(k, iterations)
    validate_metric(metric)
    points = vectors.filter(F.size("buckets") > 0) if metric == COSINE else vectors
    k, buckets = _model_shape(points, k, buckets)
    if k < 2:
        return _global_centroid(vectors)

    initializer = KMeans(
        k=k, maxIter=0, seed=seed, initMode="k-means||", distanceMeasure=metric
    )
    # MLlib zips its input with the input's norms. Without the cache, each side would need its own Python worker.
    with persisted(
        _to_mllib_vectors(points, buckets), StorageLevel.DISK_ONLY
    ) as features:
        centres = np.array(initializer.fit(features).clusterCenters())
    spark = vectors.sparkSession
    ids = pa.array(np.arange(1, len(centres) + 1))
    initial_centres = Centroids.from_matrix(
        spark, CentroidMatrix(ids, buckets, centres)
    )
    if len(initial_centres) < k:
        initial_centres = _add_farthest_centres(points, initial_centres, k, metric)
    fitted = Lloyd(iterations, metric).fit(points, initial_centres, buckets).centroids
    return _normalize_centres(fitted) if metric == COSINE else fitted


def _model_shape(
    vectors: DataFrame, k: int, buckets: np.ndarray | None, copies: int = 1
) -> tuple[int, np.ndarray]:
    """Return ``k`` capped at the distinct vector count, and the buckets in use. Raise if the model is too large."""
    first_rows = vectors.select(fingerprint()).take(2 * min(k, MAX_CLUSTERS))
    if len(set(first_rows)) < k:
        k = min(k, summarize_copies(vectors).count())
    buckets = buckets_in_use(vectors, MAX_FEATURES) if buckets is None else buckets
    limit = get_size_limit(vectors.sparkSession, MAX_FITTED_CELLS)
    if buckets is None or k > MAX_CLUSTERS or copies * k * len(buckets) > limit:
        raise ModelTooLarge(
            f"{k} clusters are too many for these vectors: a model may have {MAX_CLUSTERS} clusters, "
            f"{MAX_FEATURES} features and {limit} values ({MAX_FITTED_CELLS})"
        )
    return k, buckets


def _add_farthest_centres(
    vectors: DataFrame, centres: Centroids, k: int, metric: str
) -> Centroids:
    """Pad to ``k`` centres with the vectors farthest from any centre, as k-means|| can sample too few candidates."""
    candidates = centres.assign(vectors, metric=metric).filter("sq_dist > 0")
    extra = take_first_vectors(
        distinct_vectors(candidates, (-F.max("sq_dist")).alias("draw")),
        k - len(centres),
    )
    extra = extra.select(
        (col("cluster_id") + len(centres)).alias("cluster_id"), *VECTOR_COLUMNS
    )
    return Centroids.from_vectors(centres.vectors().unionByName(extra))


def _normalize_centres(centres: Centroids) -> Centroids:
    """Return L2-normalized centres and discard the originals."""
    matrix = centres.collected()
    centres.discard()
    return Centroids.from_matrix(
        centres.spark, matrix.moved(matrix.weights, np.sqrt(matrix.sq_norms))
    )


@dataclass(frozen=True)
class ClusterTree:
    """A binary tree of centres. The root has id 1, and an internal node n has children 2n and 2n + 1."""

    centres: Centroids
    node_ids: frozenset[int]

    @property
    def leaves(self) -> list[int]:
        """The leaf node ids, from left to right."""
        return sorted(
            (node for node in self.node_ids if 2 * node not in self.node_ids), key=bin
        )

    def ids(self) -> DataFrame:
        """Return ``(cluster_id)`` for every leaf, numbered as in ``assign``."""
        return self.centres.spark.range(1, len(self.leaves) + 1, numPartitions=1).toDF(
            "cluster_id"
        )

    def with_path(self, vectors: DataFrame) -> DataFrame:
        """Add ``path``: ``(cluster_id, sq_dist)`` of each node from root to leaf, following the nearer child."""

        def extend_path(path: Column, node: Column) -> Column:
            """Append a left child, then replace it if its right sibling is nearer. Nodes arrive in id order."""
            last = element_at(path, -1)
            is_left_child = node["cluster_id"] == shiftleft(last["cluster_id"], 1)
            is_sibling = shiftright(node["cluster_id"], 1) == shiftright(
                last["cluster_id"], 1
            )
            sibling_path = array_append(F.slice(path, 1, F.size(path) - 1), node)
            return (
                when(is_left_child, array_append(path, node))
                .when(is_sibling & (node["sq_dist"] < last["sq_dist"]), sibling_path)
                .otherwise(path)
            )

        path = aggregate("distances", array(get("distances", 0)), extend_path)
        return (
            self.centres.with_distances(vectors)
            .withColumn("path", path)
            .drop("distances")
        )

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's leaf as a 1-based ``cluster_id``, and its ``sq_dist`` to the leaf's centre.

        The leaf is found by greedy descent, so it may not be the nearest one.
        """
        with_leaf = self.with_path(vectors).withColumn("leaf", element_at("path", -1))
        leaves = lit(self.leaves).cast("array<bigint>")
        columns = {
            "cluster_id": array_position(leaves, col("leaf.cluster_id")),
            "sq_dist": col("leaf.sq_dist"),
        }
        return with_leaf.withColumns(columns).drop("path", "leaf")

    def node_totals(self, vectors: DataFrame) -> DataFrame:
        """Aggregate the vectors that pass through each node into ``(cluster_id, is_leaf, size, error)``."""
        totals = cluster_totals(
            self.with_path(vectors).select(inline("path")), self.centres.ids()
        )
        leaf_flags = [(node, 2 * node not in self.node_ids) for node in self.node_ids]
        return totals.join(
            create_local_df(
                vectors.sparkSession, leaf_flags, "cluster_id bigint, is_leaf boolean"
            ),
            "cluster_id",
        )

    def discard(self) -> None:
        """See ``Centroids.discard``."""
        self.centres.discard()


def fit_bisecting(
    vectors: DataFrame,
    k: int,
    iterations: int = 20,
    seed: int = DEFAULT_SEED,
    spare_levels: int = 0,
    buckets: np.ndarray | None = None,
) -> ClusterTree:
    """Fit a tree of ``k`` leaves, with up to ``iterations`` per split. Identical vectors can't be split.

    All clusters in a level are split together, regardless of their error. With ``spare_levels``
    the tree is grown that many levels deeper, then pruned to the splits that reduce the error most.
    """
    _check_arguments(k, iterations)
    max_leaves, buckets = _model_shape(vectors, k << spare_levels, buckets, copies=2)
    k = min(k, max_leaves)
    if k > 1:
        if 2 * (max_leaves - 1) * iterations * len(buckets) <= MAX_COLLECTED_CELLS:
            model = BisectingKMeans(k=max_leaves, maxIter=iterations, seed=seed).fit(
                _to_mllib_vectors(vectors, buckets)
            )
            nodes_context = nullcontext(_read_nodes(vectors.sparkSession, model))
        else:
            nodes_context = grow_by_levels(
                vectors,
                buckets,
                max_leaves,
                iterations,
                seed,
                partial(_with_node, vectors),
            )
        with nodes_context as nodes:
            tree = _build_tree(
                vectors.sparkSession, _select_best_splits(nodes, k), buckets
            )
    else:
        mean = _global_centroid(vectors)
        tree = ClusterTree(mean, frozenset([ROOT_ID] if mean else []))

    # The tree can also have too few leaves when a split is attempted on a cluster of identical vectors.
    indivisible = set()
    while 0 < len(tree.leaves) < k and not indivisible.issuperset(tree.leaves):
        tree = _split_leaves(
            vectors, tree, k - len(tree.leaves), indivisible, iterations, seed
        )
    return tree


def _split_leaves(
    vectors: DataFrame,
    tree: ClusterTree,
    max_splits: int,
    indivisible: set[int],
    iterations: int,
    seed: int,
) -> ClusterTree:
    """Split up to ``max_splits`` leaves, largest error first, and add those that can't be split to ``indivisible``."""
    leaves = tree.leaves
    centres = tree.centres.vectors()
    node_ids = set(tree.node_ids)
    with cached(tree.assign(vectors.select(*VECTOR_COLUMNS))) as assigned:
        errors = dict(assigned.groupBy("cluster_id").sum("sq_dist").collect())
        indivisible.update(
            leaf
            for cluster_id, leaf in enumerate(leaves, 1)
            if errors.get(cluster_id, 0) < ERROR_EPSILON
        )
        divisible_ids = [
            cluster_id
            for cluster_id in errors
            if leaves[cluster_id - 1] not in indivisible
        ]
        for cluster_id in sorted(
            divisible_ids, key=lambda cluster_id: (-errors[cluster_id], cluster_id)
        )[:max_splits]:
            leaf = leaves[cluster_id - 1]
            children = fit_kmeans(
                assigned.filter(col("cluster_id") == cluster_id).select(
                    *VECTOR_COLUMNS
                ),
                2,
                iterations,
                seed,
            )
            if len(children) < 2:
                indivisible.add(leaf)
                continue
            centres = centres.unionByName(
                children.vectors().withColumn(
                    "cluster_id", col("cluster_id") + 2 * leaf - 1
                )
            )
            node_ids.update([2 * leaf, 2 * leaf + 1])
    return ClusterTree(Centroids.from_vectors(centres), frozenset(node_ids))


def _build_tree(
    spark: SparkSession, centres: dict[int, Centre], buckets: np.ndarray
) -> ClusterTree:
    return ClusterTree(build_centroids(spark, centres, buckets), frozenset(centres))


def _with_node(
    vectors: DataFrame, centres: Centroids, node_ids: frozenset[int]
) -> DataFrame:
    """Return the vectors with the id of the leaf ``node`` that each is assigned to."""
    with_paths = ClusterTree(centres, node_ids).with_path(vectors)
    return with_paths.select(
        *VECTOR_COLUMNS, element_at("path", -1)["cluster_id"].alias("node")
    )


def _select_best_splits(nodes: dict[int, Node], k: int) -> dict[int, Centre]:
    """Greedily select the splits that reduce the error most, up to ``k`` leaves, and return centres by node id."""

    def split_gain(node_id: int) -> float:
        return nodes[node_id].error - (
            nodes[2 * node_id].error + nodes[2 * node_id + 1].error
        )

    selected = {ROOT_ID: nodes[ROOT_ID].centre}
    for _ in range(k - 1):
        divisible = [
            node_id
            for node_id in selected
            if 2 * node_id in nodes and 2 * node_id not in selected
        ]
        if not divisible:
            break
        best_id = max(divisible, key=split_gain)
        selected.update(
            {
                child_id: nodes[child_id].centre
                for child_id in (2 * best_id, 2 * best_id + 1)
            }
        )
    return selected


def _read_nodes(spark: SparkSession, model: BisectingKMeansModel) -> dict[int, Node]:
    """Return the model's nodes, keyed by id."""
    node_table = _export_node_table(spark, model)
    indexes = node_table["index"].to_pylist()
    children, sizes, costs = (
        dict(zip(indexes, node_table[name].to_pylist()))
        for name in ("children", "size", "cost")
    )
    centres = {
        index: values.values.to_numpy()
        for index, values in zip(indexes, node_table["centre"])
    }

    def resolve_children(index: int) -> list[int]:
        """Return a node's children, skipping any single child left by a failed split, as it is the same cluster."""
        return (
            resolve_children(children[index][0])
            if len(children[index]) == 1
            else children[index]
        )

    (root,) = set(indexes).difference(*children.values())
    nodes, stack = {}, [(ROOT_ID, root)]
    while stack:
        node_id, index = stack.pop()
        nodes[node_id] = Node(centres[index], sizes[index], costs[index])
        stack += enumerate(resolve_children(index), 2 * node_id)
    return nodes


def _export_node_table(spark: SparkSession, model: BisectingKMeansModel) -> pa.Table:
    """Return one row per tree node. MLlib exposes internal nodes only in a saved model."""
    temp_dir = new_shared_path(spark, "bisecting-model")
    remove_temp_dir = FileSystem(spark).make_folder(temp_dir)
    try:
        model.save(f"{temp_dir}/model")
        nodes = spark.read.parquet(f"{temp_dir}/model/data/data")
        centre = vector_to_array(col("center")).alias("centre")
        return nodes.select("index", "children", "size", "cost", centre).toArrow()
    finally:
        remove_temp_dir()


def _to_mllib_vectors(vectors: DataFrame, used_buckets: np.ndarray) -> DataFrame:
    """Convert the vectors to MLlib sparse vectors indexed by position in ``used_buckets``."""
    buckets_bc = vectors.sparkSession.sparkContext.broadcast(used_buckets)

    def to_sparse_vectors(
        buckets: pa.ListArray, weights: pa.ListArray
    ) -> pa.StructArray:
        vector_type = np.zeros(len(buckets), np.int8)
        size = np.full(len(buckets), len(buckets_bc.value), np.int32)
        fields = [
            vector_type,
            size,
            reindex_buckets(buckets, buckets_bc.value),
            weights,
        ]
        return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])

    return vectors.select(
        VectorSource.stored().map(to_sparse_vectors, VectorUDT()).alias("features")
    )


def _global_centroid(vectors: DataFrame) -> Centroids:
    return mean_centroids(vectors.withColumn("cluster_id", lit(ROOT_ID).cast("bigint")))


def _check_arguments(k: int, iterations: int) -> None:
    if k < 1 or iterations < 1:
        raise ValueError(
            f"k and iterations must be at least 1, not {k} and {iterations}"
        )
