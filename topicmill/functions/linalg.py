"""Distances between an Arrow batch of vectors and a matrix of centroids.

Spark SQL has no sparse-dense matrix product. Expressing one as explode, join and group-by costs a row
per entry and centroid, plus a shuffle; these routines compute it within the scan.
"""

import copy
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmill.functions.batches import (
    to_list_array,
    dictionary_encode,
    locate,
    reduce_rows,
    extract_vectors,
)

EUCLIDEAN = "euclidean"
COSINE = "cosine"

# Relative differences below this threshold are floating-point noise and are treated as ties or zero.
RELATIVE_TOLERANCE = 1e-12

# Batches whose density exceeds this threshold are multiplied as dense matrices.
_DENSITY_THRESHOLD = 0.2

# Target number of distances that a task keeps in memory at a time.
_CHUNK_CELLS = 1 << 18


def validate_metric(metric: str) -> None:
    if metric not in (EUCLIDEAN, COSINE):
        raise ValueError(f"metric must be {EUCLIDEAN!r} or {COSINE!r}, not {metric!r}")


class CentroidMatrix:
    """Dense centroid matrix, with rows sorted by cluster id and columns sorted by bucket."""

    def __init__(self, ids: pa.Array, buckets: np.ndarray, weights: np.ndarray):
        self.ids = ids
        self.buckets = buckets
        self.weights = weights

    @cached_property
    def sq_norms(self) -> np.ndarray:
        """Squared norms, computed lazily so a task reads only the part of a memory-mapped block that it needs."""
        return _squared_norms(self.weights)

    def __len__(self) -> int:
        return len(self.ids)

    @classmethod
    def from_entries(cls, table: pa.Table) -> "CentroidMatrix":
        """Build from rows of ``(cluster_id, bucket, weight)``."""
        ids = pc.unique(table["cluster_id"]).sort()
        return cls._filled(
            ids, pc.index_in(table["cluster_id"], ids), table["bucket"], table["weight"]
        )

    @classmethod
    def from_vectors(cls, table: pa.Table) -> "CentroidMatrix":
        """Build from rows of ``(cluster_id, buckets, weights)``."""
        sorted_table = table.sort_by("cluster_id")
        ids, (buckets, weights) = sorted_table[
            "cluster_id"
        ].combine_chunks(), extract_vectors(sorted_table)
        return cls._filled(
            ids, buckets.value_parent_indices(), buckets.flatten(), weights.flatten()
        )

    @classmethod
    def _filled(
        cls, ids: pa.Array, rows: pa.Array, buckets: pa.Array, weights: pa.Array
    ) -> "CentroidMatrix":
        distinct_buckets, columns = np.unique(buckets.to_numpy(), return_inverse=True)
        matrix = np.zeros((len(ids), len(distinct_buckets)))
        matrix[rows.to_numpy(), columns] = weights.to_numpy()
        return cls(ids, distinct_buckets, matrix)

    def to_vectors(self) -> pa.Table:
        """Convert to rows of ``(cluster_id, buckets, weights)``, omitting zero weights."""
        nonzero = self.weights != 0
        buckets = np.broadcast_to(self.buckets.astype(np.int32), nonzero.shape)
        lengths = nonzero.sum(axis=1)
        columns = [
            self.ids,
            to_list_array(buckets[nonzero], lengths),
            to_list_array(self.weights[nonzero], lengths),
        ]
        return pa.table(columns, ["cluster_id", "buckets", "weights"])

    def at(self, buckets: np.ndarray) -> np.ndarray:
        """Return the weight columns for the given buckets, with zeros for missing buckets."""
        found, positions = locate(self.buckets, buckets)
        weights = np.zeros((len(self), len(buckets)))
        weights[:, found] = self.weights.take(positions, axis=1)
        return weights

    def widened(self, buckets: np.ndarray) -> "CentroidMatrix":
        """Return the centroids reindexed to a sorted superset of their buckets."""
        return CentroidMatrix(self.ids, buckets, self.at(buckets))

    def moved(self, sums: np.ndarray, sizes: np.ndarray) -> "CentroidMatrix":
        """Return the cluster means, given sums over the same buckets. Empty clusters keep their centroid."""
        means = np.divide(
            sums, sizes[:, None], out=self.weights.copy(), where=sizes[:, None] > 0
        )
        return CentroidMatrix(self.ids, self.buckets, means)

    def parts(self) -> tuple:
        """Return the constructor arguments, which can be broadcast to executors that lack this class."""
        return self.ids, self.buckets, self.weights


class NearestCentroids(NamedTuple):
    """Index, squared distance and cosine similarity of each vector's nearest centroid."""

    position: np.ndarray
    sq_dist: np.ndarray
    cosine: np.ndarray


class SparseRows:
    """Vectors in compressed sparse row (CSR) form, with columns only for the ``buckets`` they use."""

    def __init__(self, buckets: pa.ListArray, weights: pa.ListArray):
        self.buckets, self._columns = dictionary_encode(buckets)
        self._lengths = buckets.value_lengths().to_numpy()
        self._located = None, None
        self._set_weights(weights.flatten().to_numpy())

    def __len__(self) -> int:
        return len(self._lengths)

    def packed(self, sorted_buckets: np.ndarray) -> list[bytes]:
        """Serialize to four byte strings, storing buckets as indices into ``sorted_buckets``, which must contain them."""
        # Sorted positions let a task read a large centroid in a single forward pass.
        positions, ranks = np.unique(
            self.located_in(sorted_buckets)[1].astype(np.int32), return_inverse=True
        )
        columns = ranks.astype(np.min_scalar_type(len(positions))).take(self._columns)
        arrays = (
            positions,
            columns,
            self._lengths.astype(np.int32),
            self._weights.astype(float, copy=False),
        )
        return [array.tobytes() for array in arrays]

    @classmethod
    def unpacked(
        cls,
        sorted_buckets: np.ndarray,
        positions: bytes,
        columns: bytes,
        lengths: bytes,
        weights: bytes,
    ) -> Self:
        """Deserialize the output of ``packed`` without hashing or searching for any bucket."""
        rows = cls.__new__(cls)
        positions = np.frombuffer(positions, np.int32).astype(np.intp)
        rows.buckets = sorted_buckets.take(positions)
        rows._columns = np.frombuffer(
            columns, np.min_scalar_type(len(positions))
        ).astype(np.intp)
        rows._lengths = np.frombuffer(lengths, np.int32)
        rows._located = sorted_buckets, (np.ones(len(positions), bool), positions)
        rows._set_weights(np.frombuffer(weights))
        return rows

    def scaled(self, factors: np.ndarray) -> Self:
        """Return a copy scaled by one factor per entry of ``buckets``. The index arrays are shared."""
        scaled = copy.copy(self)
        scaled._set_weights(self._weights * factors.take(self._columns))
        return scaled

    def located_in(self, sorted_buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``buckets`` with ``locate``, caching the last result for models that share a bucket array."""
        if self._located[0] is not sorted_buckets:
            self._located = sorted_buckets, locate(sorted_buckets, self.buckets)
        return self._located[1]

    def sq_distances(self, matrix: CentroidMatrix) -> np.ndarray:
        """Compute the squared Euclidean distance from every vector to every centroid."""
        sq_norms, dots, centroid_sq_norms = self._products(matrix, EUCLIDEAN)
        return _sq_distance(sq_norms[:, None] + centroid_sq_norms, dots)

    def nearest(
        self, matrix: CentroidMatrix, metric: str = EUCLIDEAN
    ) -> NearestCentroids:
        """Find each vector's nearest centroid, breaking ties by lowest index."""
        sq_norms, dots, centroid_sq_norms = self._products(matrix, metric)
        if metric == COSINE:
            cost = -_safe_divide(dots, np.sqrt(centroid_sq_norms))
            scale = np.sqrt(sq_norms)
        else:
            cost = centroid_sq_norms / 2 - dots
            scale = sq_norms / 2
        min_cost = cost.min(axis=1)
        position = (
            cost
            <= (min_cost + RELATIVE_TOLERANCE * (scale + np.abs(min_cost)))[:, None]
        ).argmax(axis=1)
        dot, sq_dist = self._against_chosen(matrix, position, dots)
        return NearestCentroids(
            position,
            sq_dist,
            _safe_divide(dot, np.sqrt(self.sq_norms * matrix.sq_norms[position])),
        )

    def sums(self, position: np.ndarray, clusters: int) -> np.ndarray:
        """Sum the vectors by cluster, returning one row per cluster and one column per entry of ``buckets``."""
        num_buckets = len(self.buckets)
        flat_indices = np.repeat(position * num_buckets, self._lengths) + self._columns
        return (
            np.bincount(flat_indices, self._weights, clusters * num_buckets)
            .astype(float, copy=False)
            .reshape(clusters, num_buckets)
        )

    def combined(self, factors: np.ndarray) -> np.ndarray:
        """Sum the vectors weighted by ``factors``, returning one value per entry of ``buckets``."""
        return np.bincount(
            self._columns,
            np.repeat(factors, self._lengths) * self._weights,
            len(self.buckets),
        )

    def dots(self, matrix: CentroidMatrix) -> np.ndarray:
        """Compute the dot product of every vector with every row of the matrix."""
        found, positions = self.located_in(matrix.buckets)
        matched_columns = slice(None) if found.all() else np.flatnonzero(found)
        non_empty = np.flatnonzero(self._lengths)
        starts = (np.cumsum(self._lengths) - self._lengths)[non_empty]
        gathered = np.zeros(len(found))
        terms = np.empty(len(self._columns))
        dots = np.zeros((len(matrix), len(self)))
        for centroid, row in zip(matrix.weights, dots):
            gathered[matched_columns] = centroid.take(positions)
            # All indices are in range. A non-default mode lets NumPy write to ``out`` without buffering.
            gathered.take(self._columns, out=terms, mode="clip")
            row[non_empty] = np.add.reduceat(
                np.multiply(terms, self._weights, out=terms), starts
            )
        return dots.T

    def _set_weights(self, weights: np.ndarray) -> None:
        self._weights = weights
        self.sq_norms = reduce_rows(np.add, np.square(weights), self._lengths)

    def _products(
        self, matrix: CentroidMatrix, metric: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the squared vector norms, the vector-centroid dot products and the squared centroid norms."""
        return self.sq_norms, self.dots(matrix), matrix.sq_norms

    def _against_chosen(
        self, matrix: CentroidMatrix, position: np.ndarray, dots: np.ndarray
    ) -> tuple:
        """Return the dot product and squared distance between each vector and its assigned centroid."""
        dot = dots[np.arange(len(self)), position]
        return dot, _sq_distance(self.sq_norms + matrix.sq_norms[position], dot)


class DenseRows(SparseRows):
    """Numeric feature vectors that use dense matrix multiplication.

    Unlike term vectors, they may all lie far from the origin, where norms and dot products suffer catastrophic
    cancellation. Distances are therefore computed relative to the median of the centroids, or element-wise.
    """

    def _set_weights(self, weights: np.ndarray) -> None:
        super()._set_weights(weights)
        self._dense = np.zeros((len(self), len(self.buckets)))
        self._dense[np.repeat(np.arange(len(self)), self._lengths), self._columns] = (
            self._weights
        )

    def _products(
        self, matrix: CentroidMatrix, metric: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        centroids = matrix.at(self.buckets)
        origin = (
            np.median(centroids, axis=0) if metric == EUCLIDEAN and len(matrix) else 0
        )
        vectors = self._dense - origin
        centroids = centroids - origin
        return (
            _squared_norms(vectors),
            vectors @ centroids.T,
            _squared_norms(centroids) + self._elsewhere(matrix),
        )

    def _against_chosen(
        self, matrix: CentroidMatrix, position: np.ndarray, dots: np.ndarray
    ) -> tuple:
        assigned = matrix.at(self.buckets)[position]
        sq_dist = (
            _squared_norms(self._dense - assigned) + self._elsewhere(matrix)[position]
        )
        return np.vecdot(self._dense, assigned), np.where(
            sq_dist > RELATIVE_TOLERANCE**2 * self.sq_norms, sq_dist, 0.0
        )

    def _elsewhere(self, matrix: CentroidMatrix) -> np.ndarray:
        """Return each centroid's squared norm over the buckets that these vectors don't use."""
        return _squared_norms(matrix.weights[:, ~np.isin(matrix.buckets, self.buckets)])


def iter_chunks(
    buckets: pa.ListArray, weights: pa.ListArray, clusters: int
) -> Iterator[SparseRows]:
    """Split a batch into one or more chunks to limit the memory used by distances to ``clusters`` centroids."""
    flat_buckets = buckets.flatten().to_numpy()
    rows_cls = (
        DenseRows
        if len(flat_buckets)
        > _DENSITY_THRESHOLD * len(buckets) * (flat_buckets.max(initial=0) + 1.0)
        else SparseRows
    )
    chunk_size = max(_CHUNK_CELLS // max(clusters, 1), 256)
    for start in range(0, max(len(buckets), 1), chunk_size):
        yield rows_cls(
            buckets.slice(start, chunk_size), weights.slice(start, chunk_size)
        )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is 0."""
    return np.divide(
        numerator, denominator, out=np.zeros(numerator.shape), where=denominator != 0
    )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _sq_distance(sq_norm_sums: np.ndarray, dots: np.ndarray) -> np.ndarray:
    sq_dist = sq_norm_sums - 2 * dots
    return np.where(sq_dist > RELATIVE_TOLERANCE * sq_norm_sums, sq_dist, 0.0)
