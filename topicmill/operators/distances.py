"""Three execution plans for computing distances between vectors and centroids.

All score vectors in one scan, without a shuffle. The broadcast plan broadcasts all centroids to every task.
The stored plan reads executor-built centroids from the shared directory. The blocked plan is for models too
large for task memory and reads them one block at a time. ``Centroids`` selects the plan.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from topicmill.functions.batches import to_list_array
from topicmill.functions.linalg import (
    COSINE,
    RELATIVE_TOLERANCE,
    CentroidMatrix,
    NearestCentroids,
    iter_chunks,
)
from topicmill.functions.vectors import VECTOR_FIELDS, VectorSource
from topicmill.operators.blocks import (
    Blocks,
    Matrix,
    StoredMatrix,
    block_numbers,
    loaded,
    build_blocks,
    save_blocks,
)
from topicmill.operators.relational import with_global_row_number

ASSIGNMENT_COLUMNS = ("cluster_id", "sq_dist", "cosine")


def nearest_in_batch(
    buckets: pa.Array, weights: pa.Array, matrix: CentroidMatrix, metric: str
) -> pa.StructArray:
    """Return ``(cluster_id, sq_dist, cosine)`` for each vector's nearest centroid."""
    chunk_results = [
        chunk.nearest(matrix, metric)
        for chunk in iter_chunks(buckets, weights, len(matrix))
    ]
    position, sq_dist, cosine = (
        pa.array(np.concatenate(column)) for column in zip(*chunk_results)
    )
    return pa.StructArray.from_arrays(
        [matrix.ids.take(position), sq_dist, cosine], ASSIGNMENT_COLUMNS
    )


def nearest_in_blocks(
    buckets: pa.Array, weights: pa.Array, blocks: Iterable[CentroidMatrix], metric: str
) -> tuple[pa.Array, NearestCentroids]:
    """Return all centroid ids and each vector's nearest centroid, keeping one block in memory at a time."""
    ids, chunks, best, offset = [], [], None, 0
    for block in blocks:
        chunks = chunks or list(iter_chunks(buckets, weights, len(block)))
        position, sq_dist, cosine = map(
            np.concatenate, zip(*(chunk.nearest(block, metric) for chunk in chunks))
        )
        block_best = NearestCentroids(position + offset, sq_dist, cosine)
        best, offset = best or block_best, offset + len(block)
        is_closer = (
            cosine > best.cosine + RELATIVE_TOLERANCE
            if metric == COSINE
            else sq_dist * (1 + RELATIVE_TOLERANCE) < best.sq_dist
        )
        best = NearestCentroids(
            *(np.where(is_closer, new, old) for new, old in zip(block_best, best))
        )
        # Copy the ids, since a view would keep the whole block in memory.
        ids.append(pa.concat_arrays([block.ids]))
    return pa.concat_arrays(ids), best


def distances_in_batch(
    buckets: pa.Array, weights: pa.Array, blocks: Iterable[CentroidMatrix]
) -> pa.ListArray:
    """Return a list of ``(cluster_id, sq_dist)`` over all centroids for each vector."""
    ids, chunks, block_distances = [], [], []
    for block in blocks:
        chunks = chunks or list(iter_chunks(buckets, weights, len(block)))
        block_distances.append(
            np.vstack([chunk.sq_distances(block) for chunk in chunks])
        )
        ids.append(pa.concat_arrays([block.ids]))
    ids = pa.concat_arrays(ids)
    tiled_ids = ids.take(np.tile(np.arange(len(ids), dtype=np.int32), len(buckets)))
    pairs = pa.StructArray.from_arrays(
        [tiled_ids, pa.array(np.hstack(block_distances).ravel())],
        ["cluster_id", "sq_dist"],
    )
    return to_list_array(pairs, np.full(len(buckets), len(ids)))


def _nearest_type(id_type: DataType) -> str:
    return f"struct<cluster_id:{id_type.simpleString()}, sq_dist:double, cosine:double>"


def _read_parts(
    spark: SparkSession,
    num_partitions: int,
    read_partition: Callable[[int], pa.Table],
    id_type: DataType,
    *fields: str,
) -> DataFrame:
    """Read a model as ``(cluster_id, *fields)`` rows, using one task per partition."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id in (
            partition_id
            for batch in batches
            for partition_id in batch["block"].to_pylist()
        ):
            yield from read_partition(partition_id).to_batches()

    return block_numbers(spark, num_partitions).mapInArrow(
        read_batches, ", ".join([f"cluster_id {id_type.simpleString()}", *fields])
    )


class BroadcastPlan:
    """Broadcasts the centroids to every task. Requires no shuffle and supports streaming DataFrames."""

    def __init__(self, spark: SparkSession, matrix: CentroidMatrix):
        self.spark = spark
        self.matrix = matrix
        self.count = len(matrix)
        self.id_type = from_arrow_type(matrix.ids.type)

    @property
    def buckets(self) -> np.ndarray:
        return self.matrix.buckets

    def widened(self, buckets: np.ndarray) -> Matrix:
        """Return the centroids reindexed to ``buckets``, an ascending superset of their current buckets."""
        return self.matrix.widened(buckets)

    def ids(self) -> DataFrame:
        return self.spark.createDataFrame(pa.table({"cluster_id": self.matrix.ids}))

    def vectors(self) -> DataFrame:
        return self.spark.createDataFrame(self.matrix.to_vectors())

    def nearest(self, source: VectorSource, metric: str) -> Column:
        get_blocks = self.for_tasks()
        result_type = _nearest_type(self.id_type)
        return source.map(
            lambda *vectors: nearest_in_batch(*vectors, *get_blocks(), metric),
            result_type,
        )

    def for_tasks(self) -> Callable[[], Iterable[CentroidMatrix]]:
        fetch_matrix, cache = self._fetcher(), []

        def get_blocks() -> list[CentroidMatrix]:
            """Build and cache the matrix once per task, so its norms are also computed only once."""
            if not cache:
                cache.append(fetch_matrix())
            return cache

        return get_blocks

    def in_blocks(self, block_size: int) -> "BlockedPlan":
        vectors = self.matrix.to_vectors()
        offsets = range(0, self.count, block_size)
        matrices = (
            CentroidMatrix.from_vectors(vectors.slice(offset, block_size))
            for offset in offsets
        )
        return BlockedPlan(
            self.spark,
            save_blocks(self.spark, matrices),
            self.count,
            block_size,
            self.id_type,
        )

    def discard(self) -> None:
        """Do nothing, as this plan has no files to delete."""

    def _fetcher(self) -> Callable[[], CentroidMatrix]:
        broadcast = self.spark.sparkContext.broadcast(self.matrix.parts())
        return lambda: CentroidMatrix(*broadcast.value)


class StoredPlan(BroadcastPlan):
    """Stores centroids that fit the broadcast limit in a file. The driver loads it only when ``matrix`` is accessed."""

    def __init__(
        self,
        spark: SparkSession,
        stored: StoredMatrix,
        buckets: np.ndarray | None = None,
    ):
        self.spark = spark
        self.stored = stored
        self.count = len(stored.ids)
        self.id_type = from_arrow_type(stored.ids.type)
        self._buckets = buckets

    @cached_property
    def matrix(self) -> CentroidMatrix:
        return loaded(self.stored)

    @property
    def buckets(self) -> np.ndarray:
        return self.matrix.buckets if self._buckets is None else self._buckets

    def widened(self, buckets: np.ndarray) -> Matrix:
        return (
            self.stored
            if len(buckets) == len(self.buckets)
            else self.matrix.widened(buckets)
        )

    def ids(self) -> DataFrame:
        return self.spark.createDataFrame(pa.table({"cluster_id": self.stored.ids}))

    def vectors(self) -> DataFrame:
        stored = self.stored
        partition_size = math.ceil(
            self.count / self.spark.sparkContext.defaultParallelism
        )

        def read_partition(partition_id: int) -> pa.Table:
            return loaded(
                stored.slice(partition_id * partition_size, partition_size)
            ).to_vectors()

        return _read_parts(
            self.spark,
            math.ceil(self.count / partition_size),
            read_partition,
            self.id_type,
            VECTOR_FIELDS,
        )

    def discard(self) -> None:
        self.stored.blocks.remove()

    def _fetcher(self) -> Callable[[], CentroidMatrix]:
        return partial(loaded, self.stored)


@dataclass(frozen=True)
class BlockedPlan:
    """Stores the centroids in id order, ``clusters_per_block`` per file. Scoring requires no shuffle."""

    spark: SparkSession
    blocks: Blocks
    count: int
    clusters_per_block: int
    id_type: DataType

    matrix = None

    @classmethod
    def from_vectors(
        cls, vectors: DataFrame, num_clusters: int, block_size: int
    ) -> "BlockedPlan":
        spark = vectors.sparkSession
        block_id = expr(f"int((block - 1) DIV {block_size})")
        block_df = with_global_row_number(vectors, ["cluster_id"], "block").withColumn(
            "block", block_id
        )
        blocks, _ = build_blocks(
            spark,
            math.ceil(num_clusters / block_size),
            lambda _, table: (CentroidMatrix.from_vectors(table), np.empty(0)),
            block_df,
        )
        return cls(
            spark,
            blocks,
            num_clusters,
            block_size,
            vectors.schema["cluster_id"].dataType,
        )

    def ids(self) -> DataFrame:
        return self._read(lambda block: pa.table({"cluster_id": block.ids}))

    def vectors(self) -> DataFrame:
        return self._read(lambda block: block.to_vectors(), VECTOR_FIELDS)

    def nearest(self, source: VectorSource, metric: str) -> Column:
        blocks = self.blocks

        def find_nearest(buckets: pa.Array, weights: pa.Array) -> pa.StructArray:
            ids, best = nearest_in_blocks(buckets, weights, blocks, metric)
            return pa.StructArray.from_arrays(
                [ids.take(best.position), best.sq_dist, best.cosine], ASSIGNMENT_COLUMNS
            )

        return source.map_windows(find_nearest, _nearest_type(self.id_type))

    def for_tasks(self) -> Callable[[], Iterable[CentroidMatrix]]:
        blocks = self.blocks
        return lambda: blocks

    def in_blocks(self, block_size: int) -> "BlockedPlan":
        source_blocks = self.blocks
        source_size = self.clusters_per_block

        def build_resized_block(
            block_id: int, _: pa.Table
        ) -> tuple[CentroidMatrix, np.ndarray]:
            first_id, offset = divmod(block_id * block_size, source_size)
            source_ids = range(
                first_id,
                min(
                    first_id + math.ceil((offset + block_size) / source_size),
                    source_blocks.count,
                ),
            )
            vectors = pa.concat_tables(
                source_blocks[source_id].to_vectors() for source_id in source_ids
            )
            return CentroidMatrix.from_vectors(
                vectors.slice(offset, block_size)
            ), np.empty(0)

        blocks, _ = build_blocks(
            self.spark, math.ceil(self.count / block_size), build_resized_block
        )
        return replace(self, blocks=blocks, clusters_per_block=block_size)

    def discard(self) -> None:
        self.blocks.remove()

    def _read(
        self, to_table: Callable[[CentroidMatrix], pa.Table], *fields: str
    ) -> DataFrame:
        blocks = self.blocks
        return _read_parts(
            self.spark,
            blocks.count,
            lambda block_id: to_table(blocks[block_id]),
            self.id_type,
            *fields,
        )
