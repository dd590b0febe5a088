"""Lloyd's k-means on a table of vectors, with one scan per iteration."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from topicmill.functions.linalg import (
    EUCLIDEAN,
    RELATIVE_TOLERANCE,
    CentroidMatrix,
    validate_metric,
)
from topicmill.operators.blocks import Matrix, block_length, loaded
from topicmill.operators.centroids import Centroids
from topicmill.operators.distances import BroadcastPlan
from topicmill.operators.relational import create_local_df
from topicmill.operators.report import ERROR_EPSILON
from topicmill.operators.scans import NUM_STATISTICS, Scanner, ScanResult, scan_blocks
from topicmill.operators.vectors import buckets_in_use
from topicmill.operators.views import FULL_VIEW, View
from topicmill.runtime import (
    MAX_MODEL_CELLS,
    is_cheap_to_collect,
    persisted,
    get_size_limit,
)

# Caching the indexed vectors costs about one scan, which a shorter run would not amortize.
_MIN_ITERATIONS_FOR_BUNDLING = 4


@dataclass(frozen=True)
class Assignment:
    """Statistics for one assignment step. Sizes and errors are listed per cluster, in id order."""

    sizes: list[int]
    errors: list[float]
    moved: int | None

    @property
    def wsse(self) -> float:
        """The within-set sum of squared errors."""
        total = sum(self.errors)
        return total if total >= ERROR_EPSILON else 0.0


@dataclass(frozen=True)
class Clustering:
    """The final centroids of a run and its assignment history, ending with the assignment to those centroids."""

    centroids: Centroids
    history: list[Assignment]

    @property
    def iterations(self) -> int:
        return len(self.history) - 1

    @property
    def last(self) -> Assignment:
        return self.history[-1]

    def totals(self) -> DataFrame:
        """Return ``(cluster_id, size, error)`` for the final assignment, including empty clusters."""
        ids = self.centroids.ids()
        errors = [
            error if error >= ERROR_EPSILON else 0.0 for error in self.last.errors
        ]
        rows = zip(
            sorted(row.cluster_id for row in ids.collect()), self.last.sizes, errors
        )
        return create_local_df(
            ids.sparkSession, rows, f"{ids.schema.toDDL()}, size bigint, error double"
        )


@dataclass(frozen=True)
class Lloyd:
    """Runs an initial assignment, then up to ``iterations`` rounds of centroid update and reassignment.

    Every row contributes, so deduplicate first if identical vectors should count once. An empty cluster
    keeps its centroid. A run stops early once no vector changes cluster, which doesn't alter its
    result. ``count_moves`` records how many vectors changed cluster, at the cost of computing distances
    twice. ``after_move`` is called with the iteration number and its centroids. Cache the vectors: each
    iteration may scan them. A long run within the broadcast limit caches an indexed copy until it ends.
    Large centroids remain in the shared directory until ``Centroids.discard`` removes them.
    """

    iterations: int = 20
    metric: str = EUCLIDEAN
    count_moves: bool = False
    after_move: Callable[[int, Centroids], None] | None = None

    def __post_init__(self):
        validate_metric(self.metric)
        if self.iterations < 0:
            raise ValueError(f"iterations must be at least 0, not {self.iterations}")

    def fit(
        self,
        vectors: DataFrame,
        initial_model: Centroids,
        buckets: np.ndarray | None = None,
    ) -> Clustering:
        return self.fit_many(vectors, [initial_model], buckets)[0]

    def fit_many(
        self,
        vectors: DataFrame,
        initial_models: Sequence[Centroids],
        buckets: np.ndarray | None = None,
        views: Sequence[View] | None = None,
    ) -> list[Clustering]:
        """Run k-means once per initial model. Runs are batched up to the broadcast limit so they share scans.

        Passing the ``buckets`` in use saves a scan. With one entry in ``views`` per initial model, each run
        clusters its own rows with its own weights, and the runs still share scans.
        """
        views = [FULL_VIEW] * len(initial_models) if views is None else views
        if len(views) != len(initial_models):
            raise ValueError(
                f"{len(initial_models)} starts need as many views, not {len(views)}"
            )
        if not all(initial_models):
            raise ValueError("a run needs at least one centroid")
        limit = get_size_limit(vectors.sparkSession, MAX_MODEL_CELLS)
        buckets, capacity = (
            buckets_in_use(vectors, limit) if buckets is None else buckets
        ), 0
        broadcast_plans = {
            i: model.plan
            for i, model in enumerate(initial_models)
            if isinstance(model.plan, BroadcastPlan)
        }
        if buckets is not None:
            buckets = np.unique(
                np.concatenate(
                    [buckets, *(plan.buckets for plan in broadcast_plans.values())]
                )
            )
            capacity = limit // (len(buckets) + NUM_STATISTICS) // self._generations

        # A view's weights add as much to the broadcast size as one extra centroid.
        results = {}
        model_sizes = [
            len(model) + (view.idf is not None)
            for model, view in zip(initial_models, views)
        ]
        pending = [i for i in broadcast_plans if model_sizes[i] <= capacity]
        while pending:
            batch_size = np.searchsorted(
                np.cumsum([model_sizes[i] for i in pending]), capacity, "right"
            )
            batch, pending = pending[:batch_size], pending[batch_size:]
            matrices = [broadcast_plans[i].widened(buckets) for i in batch]
            batch_views = [views[i] for i in batch]
            results.update(
                zip(
                    batch,
                    self._fit_with_broadcasts(vectors, matrices, batch_views, buckets),
                )
            )
        for i, (model, view) in enumerate(zip(initial_models, views)):
            if i not in results:
                with (
                    nullcontext(vectors)
                    if view.is_whole
                    else persisted(view.of(vectors))
                ) as view_vectors:
                    results[i] = self._fit_in_blocks(
                        view_vectors, model, limit if buckets is None else len(buckets)
                    )
        return [results[i] for i in range(len(initial_models))]

    @property
    def _generations(self) -> int:
        """The number of centroid sets a run sends to tasks. Counting reassignments also needs the previous set."""
        return 2 if self.count_moves else 1

    def _fit_with_broadcasts(
        self,
        vectors: DataFrame,
        initial_matrices: list[Matrix],
        views: list[View],
        buckets: np.ndarray,
    ) -> list[Clustering]:
        spark = vectors.sparkSession
        runs = [_RunState([matrix], []) for matrix in initial_matrices]
        cluster_counts = [len(matrix.ids) for matrix in initial_matrices]
        results = {}
        is_small = is_cheap_to_collect(spark, sum(cluster_counts) * len(buckets))
        with Scanner(
            vectors, views, buckets, max(cluster_counts), self.metric
        ) as scanner:
            if self.iterations >= _MIN_ITERATIONS_FOR_BUNDLING:
                scanner.keep_bundles()
            while active_runs := {
                run_id: run for run_id, run in enumerate(runs) if not run.is_done
            }:
                scan_results = scanner.scan(
                    {run_id: run.newest_first for run_id, run in active_runs.items()}
                )
                for (run_id, run), totals in zip(active_runs.items(), scan_results):
                    run.record(totals)
                    run.is_done |= len(run.history) > self.iterations
                    if run.is_done:
                        results[run_id] = _persist_final_centroids(
                            spark, run.newest_first[0], buckets, is_small
                        )
                    else:
                        run.newest_first = [totals.means, *run.newest_first][
                            : self._generations
                        ]
                        if self.after_move:
                            self.after_move(
                                len(run.history),
                                Centroids.from_matrix(spark, loaded(totals.means)),
                            )
        return [
            Clustering(results[run_id], run.history) for run_id, run in enumerate(runs)
        ]

    def _fit_in_blocks(
        self, vectors: DataFrame, initial_model: Centroids, max_buckets: int
    ) -> Clustering:
        """Fit a model that exceeds the broadcast limit in blocks. Its centroids may grow to ``max_buckets`` buckets.

        Files of superseded centroids are deleted during the run, unless they were passed to ``after_move``.
        """
        clusters_per_block = block_length(vectors.sparkSession, max_buckets)
        if not initial_model.matrix:
            clusters_per_block = min(
                clusters_per_block, initial_model.plan.clusters_per_block
            )
        history = []
        recent_plans = [initial_model.plan.in_blocks(clusters_per_block)]
        while True:
            totals = scan_blocks(vectors, recent_plans, self.metric)
            sizes = totals.sizes.astype(int).tolist()
            moved = int(totals.newcomers.sum()) if recent_plans[1:] else None
            is_unchanged = (
                bool(history)
                and sizes == history[-1].sizes
                and not totals.elsewhere.any()
            )
            history.append(Assignment(sizes, totals.errors.tolist(), moved))
            is_done = len(history) > self.iterations or (
                is_unchanged if moved is None else moved == 0
            )

            retained_plans = (
                recent_plans[:1]
                if is_done
                else [totals.means, *recent_plans][: self._generations]
            )
            for plan in (
                [totals.means] if self.after_move else [totals.means, *recent_plans]
            ):
                if plan not in retained_plans:
                    plan.blocks.remove()
            recent_plans = retained_plans
            if is_done:
                return Clustering(Centroids(retained_plans[0]), history)
            if self.after_move:
                self.after_move(len(history), Centroids(retained_plans[0]))


def _persist_final_centroids(
    spark: SparkSession, matrix: Matrix, buckets: np.ndarray, is_small: bool
) -> Centroids:
    """Return final centroids that outlive the scanner's files. A task copies large ones to a separate file."""
    if is_small or isinstance(matrix, CentroidMatrix):
        return Centroids.from_matrix(spark, loaded(matrix))
    return Centroids.made_by_tasks(
        spark, matrix.ids, buckets, lambda rows: loaded(matrix).weights[rows]
    )


@dataclass
class _RunState:
    """The state of a run in progress, including its latest centroids."""

    newest_first: list[Matrix]
    history: list[Assignment]
    is_done: bool = False

    def record(self, totals: ScanResult) -> None:
        """Append an assignment to the history and check for convergence."""
        sizes = totals.sizes.astype(int).tolist()
        moved = int(totals.newcomers.sum()) if self.newest_first[1:] else None
        if moved is not None:
            self.is_done = moved == 0
        elif self.history and sizes == self.history[-1].sizes:
            # No vector changed cluster if and only if all sizes and means are unchanged.
            self.is_done = not totals.elsewhere.any()
        self.history.append(Assignment(sizes, totals.errors.tolist(), moved))
