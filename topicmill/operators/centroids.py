"""Centroid loading, cluster assignment and centroid updates."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    explode,
    inline_outer,
    lit,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from topicmill.functions.linalg import EUCLIDEAN, CentroidMatrix, validate_metric
from topicmill.functions.vectors import (
    VECTOR_COLUMNS,
    VectorSource,
    entries,
    with_fields,
)
from topicmill.operators.blocks import StoredMatrix, block_length, build_blocks
from topicmill.operators.distances import (
    ASSIGNMENT_COLUMNS,
    BlockedPlan,
    BroadcastPlan,
    StoredPlan,
    distances_in_batch,
)
from topicmill.operators.features import TextFeatures
from topicmill.operators.vectors import pack_entries, vector_means
from topicmill.runtime import MAX_MODEL_CELLS, materialize, get_size_limit

# Centroid tables with at most this many rows are collected directly, without checking their size first.
_SMALL_TABLE_ROWS = 1 << 18


class Centroids:
    """A set of centroids with ids of any sortable type. Ties are broken by lowest id.

    If clusters times buckets in use is within the broadcast limit, the centroids are available as ``matrix``.
    Large matrices built on executors stay in the shared directory until ``matrix`` is accessed.
    Above the limit, ``matrix`` is None and each task reads the centroids from files, one block at a time.
    """

    def __init__(self, plan: BroadcastPlan | BlockedPlan):
        self.spark = plan.spark
        self.plan = plan

    def __len__(self) -> int:
        return self.plan.count

    @property
    def matrix(self) -> CentroidMatrix | None:
        return self.plan.matrix

    @classmethod
    def from_matrix(cls, spark: SparkSession, matrix: CentroidMatrix) -> "Centroids":
        plan = BroadcastPlan(spark, matrix)
        max_cells = get_size_limit(spark, MAX_MODEL_CELLS)
        if matrix.weights.size > max_cells:
            plan = plan.in_blocks(block_length(spark, len(matrix.buckets)))
        return cls(plan)

    @classmethod
    def made_by_tasks(
        cls,
        spark: SparkSession,
        ids: pa.Array,
        buckets: np.ndarray,
        weights_fn: Callable[[slice], np.ndarray],
    ) -> "Centroids":
        """Build and store centroids on executors. ``weights_fn`` returns dense weights for a slice of the sorted ids."""
        fits_broadcast = len(ids) * len(buckets) <= get_size_limit(
            spark, MAX_MODEL_CELLS
        )
        clusters_per_block = (
            len(ids) if fits_broadcast else block_length(spark, len(buckets))
        )

        def build_block(
            block_id: int, _: pa.Table
        ) -> tuple[CentroidMatrix, np.ndarray]:
            row_slice = slice(
                block_id * clusters_per_block, (block_id + 1) * clusters_per_block
            )
            return CentroidMatrix(
                ids[row_slice], buckets, weights_fn(row_slice)
            ), np.empty(0)

        blocks, _ = build_blocks(
            spark, math.ceil(len(ids) / clusters_per_block), build_block
        )
        if fits_broadcast:
            return cls(StoredPlan(spark, StoredMatrix(ids, blocks, 0), buckets))
        return cls(
            BlockedPlan(
                spark, blocks, len(ids), clusters_per_block, from_arrow_type(ids.type)
            )
        )

    @classmethod
    def from_vectors(cls, vectors: DataFrame, collect: bool = True) -> "Centroids":
        """Create one centroid per ``(cluster_id, buckets, weights)`` row, choosing the plan by model size.

        With ``collect=False``, centroids are written to the shared directory even if within the broadcast limit.
        """
        spark = vectors.sparkSession
        centroids_df = materialize(vectors.select("cluster_id", *VECTOR_COLUMNS))
        max_cells = get_size_limit(spark, MAX_MODEL_CELLS)
        # The entry count is an upper bound on the buckets in use, so run the distinct count only if needed.
        num_clusters, num_buckets = centroids_df.agg(
            count("*"), F.sum(size("buckets"))
        ).first()
        if num_clusters and num_clusters * num_buckets > max_cells:
            num_buckets = centroids_df.select(explode("buckets")).distinct().count()
            if num_clusters * num_buckets > max_cells:
                return cls(
                    BlockedPlan.from_vectors(
                        centroids_df, num_clusters, block_length(spark, num_buckets)
                    )
                )
        if collect or not num_clusters:
            return cls.from_matrix(
                spark, CentroidMatrix.from_vectors(centroids_df.toArrow())
            )
        ids = (
            centroids_df.select("cluster_id")
            .toArrow()["cluster_id"]
            .combine_chunks()
            .sort()
        )
        block_df = centroids_df.withColumn("block", lit(0))
        blocks, _ = build_blocks(
            spark,
            1,
            lambda _, table: (CentroidMatrix.from_vectors(table), np.empty(0)),
            block_df,
        )
        return cls(StoredPlan(spark, StoredMatrix(ids, blocks, 0)))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Centroids":
        """Load centroids from ``(cluster_id, bucket, weight)`` rows. Missing buckets have zero weight."""
        head = (
            table.select("cluster_id", "bucket", "weight")
            .limit(_SMALL_TABLE_ROWS + 1)
            .toArrow()
        )
        num_cells = (
            pc.count_distinct(head["cluster_id"]).as_py()
            * pc.count_distinct(head["bucket"]).as_py()
        )
        if head.num_rows <= _SMALL_TABLE_ROWS and num_cells <= get_size_limit(
            table.sparkSession, MAX_MODEL_CELLS
        ):
            return cls.from_matrix(
                table.sparkSession, CentroidMatrix.from_entries(head)
            )
        return cls.from_vectors(pack_entries(table, "cluster_id"))

    @classmethod
    def from_saved_table(cls, table: DataFrame) -> "Centroids":
        """Like ``from_table``, for a table that is cheap to count. Large tables are not collected to the driver."""
        if table.count() <= _SMALL_TABLE_ROWS:
            return cls.from_table(table)
        return cls.from_vectors(pack_entries(table, "cluster_id"), collect=False)

    def collected(self) -> CentroidMatrix:
        """Collect all centroids to the driver, even above the broadcast limit. They must fit in driver memory."""
        return (
            CentroidMatrix.from_vectors(self.vectors().toArrow())
            if self.matrix is None
            else self.matrix
        )

    def ids(self) -> DataFrame:
        """Return one ``(cluster_id)`` row per centroid."""
        return self.plan.ids()

    def vectors(self) -> DataFrame:
        """Return one ``(cluster_id, buckets, weights)`` row per centroid."""
        return self.plan.vectors()

    def entries(self) -> DataFrame:
        """Return one ``(cluster_id, bucket, weight)`` row per non-zero weight."""
        return self.vectors().select("cluster_id", entries())

    def table(self) -> DataFrame:
        """Return the storage format: ``entries``, plus a zero weight at bucket 0 for each all-zero centroid."""
        rows = self.vectors().select(
            "cluster_id",
            inline_outer(arrays_zip(*VECTOR_COLUMNS)).alias("bucket", "weight"),
        )
        return rows.fillna(0, ["bucket", "weight"])

    def assign(
        self,
        df: DataFrame,
        features: TextFeatures | None = None,
        metric: str = EUCLIDEAN,
    ) -> DataFrame:
        """Add the ``cluster_id`` of each vector's nearest centroid, and the ``sq_dist`` and ``cosine`` to it.

        If ``features`` is given, rows are texts and are vectorized on the fly. The nearest centroid has the
        smallest Euclidean distance, or with ``COSINE`` the highest cosine similarity. Similarity to a zero
        vector is 0. If there are no centroids, all three columns are null.
        """
        validate_metric(metric)
        if not self:
            column_types = zip(
                ASSIGNMENT_COLUMNS, [self.plan.id_type, "double", "double"]
            )
            return df.withColumns(
                {name: lit(None).cast(data_type) for name, data_type in column_types}
            )
        return with_fields(
            df, self.plan.nearest(self._source(features), metric), ASSIGNMENT_COLUMNS
        )

    def with_distances(
        self, df: DataFrame, features: TextFeatures | None = None
    ) -> DataFrame:
        """Add a ``distances`` array with ``(cluster_id, sq_dist)`` for every centroid, ordered by id."""
        get_blocks = self.plan.for_tasks()
        pair_type = (
            f"struct<cluster_id:{self.plan.id_type.simpleString()}, sq_dist:double>"
        )
        distances = self._source(features).map(
            lambda *batch: distances_in_batch(*batch, get_blocks()),
            f"array<{pair_type}>",
        )
        return with_fields(df, struct(distances.alias("distances")), ("distances",))

    def moved_to_means(self, assigned_df: DataFrame) -> "Centroids":
        """Return centroids updated to the mean of their assigned vectors. Empty clusters keep their centroid."""
        means_df = materialize(vector_means(assigned_df, "cluster_id").drop("size"))
        empty_clusters_df = self.vectors().join(means_df, "cluster_id", "left_anti")
        return Centroids.from_vectors(means_df.unionByName(empty_clusters_df))

    def discard(self) -> None:
        """Delete any files backing the centroids. Results that have not been evaluated yet still need them."""
        self.plan.discard()

    def _source(self, features: TextFeatures | None) -> VectorSource:
        return features.source(self.spark) if features else VectorSource.stored()


def mean_centroids(assigned_df: DataFrame) -> Centroids:
    """Compute one centroid per ``cluster_id`` as the mean of its vectors."""
    return Centroids.from_vectors(vector_means(assigned_df, "cluster_id"))
