"""Block storage for matrices that are too large to broadcast, as size-bounded files in the shared directory.

Tasks write and read the blocks one at a time, so the full matrix never passes through the driver or
has to fit on one machine. The files survive executor loss.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from topicmill.functions.batches import to_list_array
from topicmill.functions.linalg import CentroidMatrix
from topicmill.runtime import MAX_MODEL_CELLS, new_shared_path, get_size_limit
from topicmill.sources.task_files import TaskFolder

# Takes a block id and its input rows, and returns the block plus a small array of statistics for the driver.
BlockBuilder = Callable[[int, pa.Table], tuple[CentroidMatrix, np.ndarray]]
StreamingBlockBuilder = Callable[
    [int, Iterator[pa.RecordBatch]], tuple[CentroidMatrix, np.ndarray]
]

# Building a block takes several block-sized arrays in task memory, so keep blocks well below the default limit.
_BLOCK_CELLS = 1 << 22


def block_length(spark: SparkSession, breadth: int) -> int:
    """Return the number of rows per block given ``breadth`` columns, or of columns given ``breadth`` rows."""
    return max(
        min(get_size_limit(spark, MAX_MODEL_CELLS), _BLOCK_CELLS) // max(breadth, 1), 1
    )


@dataclass(frozen=True)
class Blocks:
    """Lazily loaded matrix blocks, indexed by block id. Only the job that wrote them can ``remove`` them."""

    folder: TaskFolder
    count: int
    remove: Callable[[], None] | None = None

    def __reduce__(self):
        return Blocks, (self.folder, self.count)

    def __getitem__(self, block_id: int) -> CentroidMatrix:
        return read_matrix(self.folder, block_id)

    def __iter__(self) -> Iterator[CentroidMatrix]:
        return (self[block_id] for block_id in range(self.count))


@dataclass(frozen=True)
class StoredMatrix:
    """Centroids stored in blocks partitioned by bucket range, starting at row offset ``first``."""

    ids: pa.Array
    blocks: Blocks
    first: int

    def slice(self, first: int, count: int) -> "StoredMatrix":
        """Return up to ``count`` centroids, starting at offset ``first``."""
        return StoredMatrix(
            self.ids.slice(first, count), self.blocks, self.first + first
        )


Matrix = CentroidMatrix | StoredMatrix


def loaded(matrix: Matrix) -> CentroidMatrix:
    if isinstance(matrix, CentroidMatrix):
        return matrix
    row_slice = slice(matrix.first, matrix.first + len(matrix.ids))
    buckets, weights = zip(
        *((block.buckets, block.weights[row_slice]) for block in matrix.blocks)
    )
    return CentroidMatrix(matrix.ids, np.concatenate(buckets), np.hstack(weights))


def read_matrix(folder: TaskFolder, name: int | str) -> CentroidMatrix:
    with folder.open(f"{name}.arrow") as file:
        ids, buckets, weights = (
            column.flatten() for column in pa.ipc.open_file(file).get_batch(0).columns
        )
    return CentroidMatrix(
        ids, buckets.to_numpy(), weights.to_numpy().reshape(len(ids), len(buckets))
    )


def write_matrix(folder: TaskFolder, name: int | str, matrix: CentroidMatrix) -> None:
    columns = {
        "ids": matrix.ids,
        "buckets": matrix.buckets,
        "weights": matrix.weights.ravel(),
    }
    batch = pa.record_batch(
        {name: to_list_array(values, [len(values)]) for name, values in columns.items()}
    )
    with folder.publishing(f"{name}.arrow") as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write(batch)


def save_blocks(spark: SparkSession, matrices: Iterable[CentroidMatrix]) -> Blocks:
    """Write blocks from the driver to the shared directory, one at a time."""
    (folder, remove), count = (
        TaskFolder.create(spark, new_shared_path(spark, "blocks")),
        0,
    )
    for count, matrix in enumerate(matrices, 1):
        write_matrix(folder, count - 1, matrix)
    return Blocks(folder, count, remove)


def block_numbers(spark: SparkSession, count: int) -> DataFrame:
    """Return a DataFrame of ``block`` ids with one partition, and so one task, per block."""
    return spark.range(count, numPartitions=max(count, 1)).selectExpr(
        "int(id) AS block"
    )


def build_blocks(
    spark: SparkSession, count: int, make: BlockBuilder, rows: DataFrame | None = None
) -> tuple[Blocks, list[np.ndarray]]:
    """Build each block in its own task from the ``rows`` with that ``block`` id. Rows must not contain nulls.

    Returns the blocks and the flattened statistics that ``make`` returned for each.
    """
    return build_blocks_streaming(
        spark,
        count,
        lambda block_id, batches: make(block_id, pa.Table.from_batches(batches)),
        rows,
    )


def build_blocks_streaming(
    spark: SparkSession,
    count: int,
    make: StreamingBlockBuilder,
    rows: DataFrame | None = None,
) -> tuple[Blocks, list[np.ndarray]]:
    """Like ``build_blocks``, but stream each task's rows in batches, so they need not fit in memory."""
    folder, remove = TaskFolder.create(spark, new_shared_path(spark, "blocks"))

    def write_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = (first_batch := next(batches))["block"][0].as_py()
        matrix, stats = make(
            block_id,
            (batch.drop_null() for batch in itertools.chain([first_batch], batches)),
        )
        write_matrix(folder, block_id, matrix)
        yield pa.record_batch(
            {"values": to_list_array(stats.ravel().astype(float), [stats.size])}
        )

    input_df = block_numbers(spark, count)
    if rows is not None:
        input_df = (
            input_df.coalesce(1)
            .unionByName(rows, allowMissingColumns=True)
            .repartitionById(count, "block")
        )
    results = input_df.mapInArrow(write_block, "values array<double>").toArrow()[
        "values"
    ]
    return Blocks(folder, count, remove), [
        result.values.to_numpy() for result in results
    ]
