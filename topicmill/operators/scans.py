"""Assign vectors to centroids and aggregate them by cluster in a single scan.

Each task accumulates a table of partial totals, with a row per cluster and a column per bucket, and emits its
non-zero cells. These are merged by bucket range, so the vectors are never shuffled and a dominant cluster
causes no skew. The task that merges a range writes its means to the shared directory for the next scan,
and the driver collects only a few statistics per cluster. Only small tables are merged on the driver.

Multiple centroid sets can share a scan, each with its own rows of that table and its own view of the
vectors. The vectors are indexed once for all sets, and long runs cache the indexed form across scans.

Centroids that exceed the broadcast limit also need only one scan. Their merged cells go to one task per block,
which writes that block's means.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from topicmill.functions.batches import windows
from topicmill.functions.linalg import RELATIVE_TOLERANCE, CentroidMatrix
from topicmill.functions.vectors import VECTOR_COLUMNS
from topicmill.operators.blocks import (
    Blocks,
    Matrix,
    StoredMatrix,
    loaded,
    build_blocks,
    build_blocks_streaming,
)
from topicmill.operators.bundles import (
    BUNDLE_SCHEMA,
    BUNDLE_SETTINGS,
    Bundle,
    build_bundles,
    pack,
    unpack,
)
from topicmill.operators.distances import BlockedPlan, nearest_in_blocks
from topicmill.operators.views import View
from topicmill.runtime import changed_settings, is_cheap_to_collect, persisted

# Each cluster's row holds its bucket sums, followed by its size, error and count of newly assigned vectors.
NUM_STATISTICS = 3

# A task's partial totals for one bucket range: the flat indices and values of the non-zero cells, as bytes.
_PARTIAL_TOTALS_SCHEMA = "block int, places binary, totals binary"

# Target number of cells per merge task. The range count is capped to limit the files each scan task opens.
_CELLS_PER_RANGE = 1 << 22
_MAX_RANGES = 256

# Converts a task's record batches to bundles, given the scanner's buckets.
_BundleReader = Callable[[Iterator[pa.RecordBatch], np.ndarray], Iterator[Bundle]]


class ScanResult(NamedTuple):
    """Updated ``means`` and per-cluster statistics for one centroid set; ``elsewhere`` flags centroids that moved."""

    means: Matrix | BlockedPlan
    sizes: np.ndarray
    errors: np.ndarray
    newcomers: np.ndarray
    elsewhere: np.ndarray


class Scanner(ExitStack):
    """Runs repeated scans over ``views`` of one table, for models with at most ``clusters`` centroids.

    ``buckets`` must be sorted ascending and include every bucket the table uses. The scanner releases its
    resources when its ``with`` block exits.
    """

    def __init__(
        self,
        vectors_df: DataFrame,
        views: Sequence[View],
        buckets: np.ndarray,
        clusters: int,
        metric: str,
    ):
        super().__init__()
        view_flags = (
            view.includes().alias(f"in_{view_id}") for view_id, view in enumerate(views)
        )
        self._rows = vectors_df.select(*VECTOR_COLUMNS, *view_flags)
        self._read: _BundleReader = lambda batches, _: build_bundles(batches, clusters)
        self._spark = vectors_df.sparkSession
        self._width = len(buckets)
        self._metric = metric
        self._tasks = self._rows.rdd.getNumPartitions()
        self._stored: list[Blocks] = []
        self._buckets = self._spark.sparkContext.broadcast(buckets)
        self._factors = self._spark.sparkContext.broadcast(
            [view.idf and view.idf.factors(buckets) for view in views]
        )
        for cleanup in (
            self._buckets.destroy,
            self._factors.destroy,
            self._remove_stored,
        ):
            self.callback(cleanup)

    def keep_bundles(self) -> None:
        """Cache the bundles on the next scan, so later scans skip reading and indexing the vectors.

        The cache uses about ten bytes per entry and spills to disk. Bundles are recomputed after executor loss.
        """
        read_bundles = self._read
        buckets_bc = self._buckets
        self.enter_context(changed_settings(self._spark, BUNDLE_SETTINGS))
        packed_df = self._rows.mapInArrow(
            lambda batches: pack(
                read_bundles(batches, buckets_bc.value), buckets_bc.value
            ),
            BUNDLE_SCHEMA,
        )
        self._rows, self._read = self.enter_context(persisted(packed_df)), unpack

    def scan(self, models: Mapping[int, Sequence[Matrix]]) -> list[ScanResult]:
        """Compute a ``ScanResult`` for each model. ``models`` is keyed by the index of the view to scan.

        Each model lists its current centroids, optionally followed by the previous ones for counting reassignments.
        All must span the scanner's buckets. Stored means are deleted by the first scan that doesn't use them.
        """
        matrices = {
            (view_id, generation): matrix
            for view_id, model in models.items()
            for generation, matrix in enumerate(model)
        }
        stored_matrices = {
            key: matrix
            for key, matrix in matrices.items()
            if isinstance(matrix, StoredMatrix)
        }
        self._remove_stored(but=[matrix.blocks for matrix in stored_matrices.values()])
        matrices_bc = self._spark.sparkContext.broadcast(
            {key: matrices[key].parts() for key in matrices.keys() - stored_matrices}
        )

        current_matrices = [model[0] for model in models.values()]
        row_offsets = np.cumsum(
            [0, *(len(matrix.ids) for matrix in current_matrices)]
        ).tolist()
        num_cells = self._tasks * row_offsets[-1] * (self._width + NUM_STATISTICS)
        merge_on_driver = is_cheap_to_collect(self._spark, num_cells)
        num_ranges = (
            1
            if merge_on_driver
            else min(math.ceil(num_cells / _CELLS_PER_RANGE), self._tasks, _MAX_RANGES)
        )
        bounds = [
            self._width * range_id // num_ranges for range_id in range(num_ranges + 1)
        ]
        read_bundles = self._read
        buckets_bc = self._buckets
        factors_bc = self._factors
        metric = self._metric
        keys_by_view = {
            view_id: [(view_id, generation) for generation in range(len(model))]
            for view_id, model in models.items()
        }

        def get_matrix(key: tuple[int, int]) -> Matrix:
            return stored_matrices.get(key) or CentroidMatrix(*matrices_bc.value[key])

        def compute_partial_totals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_models = [
                [loaded(get_matrix(key)) for key in model_keys]
                for model_keys in keys_by_view.values()
            ]
            view_factors = [
                (view_id, factors_bc.value[view_id]) for view_id in keys_by_view
            ]
            yield from _split_by_column_range(
                _aggregate_partition(
                    read_bundles(batches, buckets_bc.value),
                    buckets_bc.value,
                    local_models,
                    view_factors,
                    metric,
                ),
                bounds,
            )

        def merge_range(
            range_id: int, batches: Iterable[pa.RecordBatch]
        ) -> tuple[CentroidMatrix, np.ndarray]:
            range_buckets = buckets_bc.value[bounds[range_id] : bounds[range_id + 1]]
            return _merge(
                batches,
                range_buckets,
                np.vstack(
                    [
                        loaded(get_matrix((view_id, 0))).at(range_buckets)
                        for view_id in keys_by_view
                    ]
                ),
            )

        try:
            partial_df = self._rows.mapInArrow(
                compute_partial_totals, _PARTIAL_TOTALS_SCHEMA
            )
            if merge_on_driver:
                merged_means, merged_stats = merge_range(
                    0, partial_df.toArrow().to_batches()
                )
                weights_by_model, stats_by_range = zip(
                    current_matrices, np.split(merged_means.weights, row_offsets[1:-1])
                ), [merged_stats]
                means = [
                    CentroidMatrix(matrix.ids, merged_means.buckets, weights)
                    for matrix, weights in weights_by_model
                ]
            else:
                blocks, stats_by_range = build_blocks_streaming(
                    self._spark, num_ranges, merge_range, partial_df
                )
                self._stored.append(blocks)
                means = [
                    StoredMatrix(matrix.ids, blocks, offset)
                    for matrix, offset in zip(current_matrices, row_offsets)
                ]
        finally:
            matrices_bc.destroy()
        # All ranges report the same statistics, and a centroid has moved if it moved in any range.
        stats_by_model = np.split(
            np.max(stats_by_range, axis=0).reshape(row_offsets[-1], -1),
            row_offsets[1:-1],
        )
        return [
            ScanResult(matrix, *stats.T) for matrix, stats in zip(means, stats_by_model)
        ]

    def _remove_stored(self, but: Sequence[Blocks] = ()) -> None:
        for blocks in [blocks for blocks in self._stored if blocks not in but]:
            self._stored.remove(blocks)
            blocks.remove()


def _aggregate_partition(
    bundles: Iterable[Bundle],
    buckets: np.ndarray,
    models: list[list[CentroidMatrix]],
    view_factors: list,
    metric: str,
) -> np.ndarray:
    """Compute the table of partial totals for one partition."""
    totals, rows_by_model = _allocate_totals([model[0] for model in models])
    # Share one bucket array across all matrices so each bundle looks up its buckets only once.
    for matrix in itertools.chain(*models):
        matrix.buckets = buckets
    for raw_vectors, view_masks in bundles:
        _, columns = raw_vectors.located_in(buckets)
        for model, rows, (view_id, factors) in zip(models, rows_by_model, view_factors):
            vectors = (
                raw_vectors
                if factors is None
                else raw_vectors.scaled(factors.take(columns))
            )
            assignments = [vectors.nearest(matrix, metric) for matrix in model]
            # Assign vectors outside the view to a trailing dummy cluster, whose totals are discarded.
            cluster_indices = np.where(
                view_masks[view_id], assignments[0].position, len(rows)
            )
            for row, sums in zip(rows, vectors.sums(cluster_indices, len(rows) + 1)):
                row[columns] += sums
            for stat_index, values in enumerate(
                [
                    None,
                    assignments[0].sq_dist,
                    cluster_indices != assignments[-1].position,
                ]
            ):
                rows[:, stat_index - NUM_STATISTICS] += np.bincount(
                    cluster_indices, values, len(rows) + 1
                )[:-1]
    return totals


def _split_by_column_range(
    totals: np.ndarray, bounds: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield one ``_PARTIAL_TOTALS_SCHEMA`` row per column range. Each includes the statistics, as means need the sizes."""
    for range_id, (start, end) in enumerate(itertools.pairwise(bounds)):
        range_totals = np.hstack([totals[:, start:end], totals[:, -NUM_STATISTICS:]])
        indices = np.flatnonzero(range_totals != 0)
        binary_columns = [indices.astype(np.int32).tobytes()], [
            range_totals.take(indices).tobytes()
        ]
        yield pa.record_batch(
            [pa.array([range_id], pa.int32()), *binary_columns],
            ["block", "places", "totals"],
        )


def _merge(
    batches: Iterable[pa.RecordBatch], buckets: np.ndarray, weights: np.ndarray
) -> tuple[CentroidMatrix, np.ndarray]:
    """Return one range's means and the other ``ScanResult`` fields as columns, given its current centroid ``weights``."""
    totals = np.zeros((len(weights), len(buckets) + NUM_STATISTICS))
    for batch in batches:
        for indices, values in zip(batch["places"], batch["totals"]):
            np.add.at(
                totals.ravel(),
                np.frombuffer(indices.as_buffer(), np.int32),
                np.frombuffer(values.as_buffer()),
            )
    sums, stats = np.hsplit(totals, [len(buckets)])
    means = CentroidMatrix(pa.array(np.arange(len(weights))), buckets, weights).moved(
        sums, stats[:, 0]
    )
    has_moved = [
        not np.allclose(new, old, rtol=RELATIVE_TOLERANCE, atol=0)
        for new, old in zip(means.weights, weights)
    ]
    return means, np.column_stack([stats, has_moved])


def _allocate_totals(
    matrices: list[CentroidMatrix],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a zero-filled totals table and a NumPy view of each matrix's rows in it."""
    end_offsets = np.cumsum([len(matrix) for matrix in matrices])
    totals = np.zeros((end_offsets[-1], len(matrices[0].buckets) + NUM_STATISTICS))
    return totals, np.split(totals, end_offsets[:-1])


def scan_blocks(
    vectors_df: DataFrame, model: Sequence[BlockedPlan], metric: str
) -> ScanResult:
    """Like ``Scanner.scan``, for one model too large to broadcast. The driver collects four values per cluster."""
    current_plan = model[0]
    generations = [plan.blocks for plan in model]
    clusters_per_block = current_plan.clusters_per_block

    def update_block(
        block_id: int, cells: pa.Table
    ) -> tuple[CentroidMatrix, np.ndarray]:
        centroids = generations[0][block_id]
        cluster_indices, buckets, values = (
            cells[name].to_numpy() for name in ("position", "bucket", "total")
        )
        used_buckets = np.unique(
            np.concatenate(
                [
                    np.arange(-NUM_STATISTICS, 0, dtype=np.int32),
                    centroids.buckets,
                    buckets,
                ]
            )
        )
        totals = np.zeros((len(centroids), len(used_buckets)))
        totals[
            cluster_indices - block_id * clusters_per_block,
            used_buckets.searchsorted(buckets),
        ] = values
        centroids = centroids.widened(used_buckets[NUM_STATISTICS:])
        means = centroids.moved(totals[:, NUM_STATISTICS:], totals[:, 0])
        has_moved = ~np.isclose(
            means.weights, centroids.weights, rtol=RELATIVE_TOLERANCE, atol=0
        ).all(1)
        return means, np.column_stack([totals[:, :NUM_STATISTICS], has_moved])

    partial_df = vectors_df.select(*VECTOR_COLUMNS).mapInArrow(
        lambda batches: _aggregate_partition_sparse(batches, generations, metric),
        "position bigint, bucket int, total double",
    )
    merged_df = partial_df.groupBy("position", "bucket").agg(
        F.sum("total").alias("total")
    )
    merged_df = merged_df.withColumn(
        "block", expr(f"int(position DIV {clusters_per_block})")
    )
    blocks, stats = build_blocks(
        current_plan.spark, current_plan.blocks.count, update_block, merged_df
    )
    return ScanResult(
        replace(current_plan, blocks=blocks),
        *np.concatenate(stats).reshape(current_plan.count, -1).T,
    )


def _aggregate_partition_sparse(
    batches: Iterator[pa.RecordBatch], model: list[Blocks], metric: str
) -> Iterator[pa.RecordBatch]:
    """Yield partial totals by cluster ``position`` and bucket. Statistics are stored in negative buckets."""
    col_names = ["position", "bucket", "total"]
    for buckets, weights in windows(batch.columns for batch in batches):
        assignments = [
            nearest_in_blocks(buckets, weights, blocks, metric)[1] for blocks in model
        ]
        cluster_indices = assignments[0].position
        cells = [
            (
                np.repeat(cluster_indices, buckets.value_lengths().to_numpy()),
                buckets.flatten(),
                weights.flatten(),
            )
        ]
        stats = (
            np.ones(len(cluster_indices)),
            assignments[0].sq_dist,
            (cluster_indices != assignments[-1].position).astype(float),
        )
        for bucket, values in enumerate(stats, -NUM_STATISTICS):
            cells.append(
                (
                    cluster_indices,
                    np.full(len(cluster_indices), bucket, np.int32),
                    values,
                )
            )
        table = pa.concat_tables(
            pa.table(list(columns), col_names) for columns in cells
        )
        sums = table.group_by(col_names[:2], use_threads=False).aggregate(
            [("total", "sum")]
        )
        yield from sums.select([*col_names[:2], "total_sum"]).rename_columns(
            col_names
        ).to_batches()
