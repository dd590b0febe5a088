"""Truncated SVD: the leading right singular vectors of a table of sparse vectors.

Uses subspace iteration. Each iteration is one scan that multiplies a small trial basis by the vectors'
Gram matrix without materializing it. Only per-bucket sums are shuffled, never the input vectors.

The basis is stored in blocks partitioned by bucket range and is never collected. The driver only receives
its inner products, summed over the blocks, and computes the small matrix that transforms the basis.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from topicmill.functions.batches import to_list_array, filter_entries, windows
from topicmill.functions.linalg import RELATIVE_TOLERANCE, CentroidMatrix, SparseRows
from topicmill.functions.text import DEFAULT_SEED
from topicmill.functions.vectors import VECTOR_COLUMNS, VectorSource
from topicmill.operators.blocks import (
    Blocks,
    block_length,
    build_blocks,
    build_blocks_streaming,
)

# Multiplication keeps several copies of the vectors in memory, so tasks process about this many entries at a time.
_MAX_BUFFERED_ENTRIES = 1 << 20


class NotConverged(RuntimeError):
    """Raised when subspace iteration does not converge within the maximum number of scans."""


class SingularVectors(NamedTuple):
    """``count`` singular vectors. Each block holds one bucket range of every vector."""

    count: int
    blocks: Iterable[CentroidMatrix]


def compute_truncated_svd(
    vectors: DataFrame,
    buckets: np.ndarray,
    k: int,
    tolerance: float = 0.02,
    max_scans: int = 100,
    seed: int = DEFAULT_SEED,
) -> SingularVectors:
    """Compute the top ``k`` right singular vectors over the ascending ``buckets`` in use.

    The results are orthonormal, except that those beyond the matrix rank are zero. Iteration stops once each
    squared singular value is guaranteed to be within the relative ``tolerance`` of a true one. Raises
    ``NotConverged`` if that takes more than ``max_scans``. Cache ``vectors``, as it is scanned repeatedly.
    """
    if not len(buckets):
        return SingularVectors(k, ())
    spark = vectors.sparkSession
    # Oversample the basis so the leading singular vectors converge faster.
    trial_basis, gram = _init_random_basis(
        spark, min(2 * k + 8, len(buckets)), buckets, seed
    )
    for _ in range(max_scans):
        stacked, gram, projected = _apply_gram_operator(
            vectors, trial_basis, _orthonormalization_matrix(gram)
        )
        trial_basis.remove()
        # Reorthonormalize to remove the rounding error left by the first pass.
        correction = _orthonormalization_matrix(gram)
        eigvals, eigvecs = np.linalg.eigh(correction @ projected @ correction.T)
        eigvals, ritz_coeffs = eigvals[::-1], eigvecs.T[::-1] @ correction
        rank = np.count_nonzero(eigvals[:k] > RELATIVE_TOLERANCE * eigvals[0])

        # The shift centres the unwanted part of the spectrum on zero, so that it decays faster.
        shifted, residuals = (
            np.hstack([-shift * ritz_coeffs, ritz_coeffs])
            for shift in (eigvals[-1] / 2, eigvals[:, None])
        )
        trial_basis, gram = _transform_basis(spark, stacked, shifted, residuals[:rank])
        gram, sq_residuals = (
            gram[: len(ritz_coeffs), : len(ritz_coeffs)],
            gram.diagonal()[len(ritz_coeffs) :],
        )
        if (sq_residuals <= np.square(tolerance * eigvals[:rank])).all():
            components, _ = _transform_basis(
                spark,
                stacked,
                np.pad(ritz_coeffs[:rank], [(0, k - rank), (0, ritz_coeffs.shape[1])]),
            )
            stacked.remove()
            trial_basis.remove()
            return SingularVectors(k, components)
        stacked.remove()
    trial_basis.remove()
    raise NotConverged(
        f"{max_scans} scans did not bring {k} directions within {tolerance:.2%}; allow more"
    )


def project(vectors: DataFrame, components: SingularVectors) -> DataFrame:
    """Replace each vector with ``coords``, its projection onto the singular vectors, without a shuffle."""

    def project_batch(buckets: pa.ListArray, weights: pa.ListArray) -> pa.ListArray:
        coords = np.zeros((len(buckets), components.count))
        for block in components.blocks:
            coords += _slice_to_block(block, buckets, weights).dots(block)
        return to_list_array(coords.ravel(), np.full(len(buckets), components.count))

    coords = VectorSource.stored().map_windows(
        project_batch, "array<double>", _MAX_BUFFERED_ENTRIES
    )
    return vectors.withColumn("coords", coords).drop(*VECTOR_COLUMNS)


def _orthonormalization_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the matrix that orthonormalizes a basis given its Gram matrix, dropping linearly dependent directions."""
    norms = np.sqrt(gram.diagonal())
    scales = np.divide(1, norms, out=np.zeros(len(gram)), where=norms > 0)
    eigvals, eigvecs = np.linalg.eigh(gram * scales * scales[:, None])
    return (
        eigvecs[:, eigvals > RELATIVE_TOLERANCE]
        / np.sqrt(eigvals[eigvals > RELATIVE_TOLERANCE])
    ).T * scales


def _build_block(buckets: np.ndarray, weights: np.ndarray) -> CentroidMatrix:
    return CentroidMatrix(pa.array(np.arange(len(weights))), buckets, weights)


def _slice_to_block(
    block: CentroidMatrix, buckets: pa.ListArray, weights: pa.ListArray
) -> SparseRows:
    """Restrict the vectors to the block's bucket range."""
    bucket_ids = buckets.flatten().to_numpy()
    return SparseRows(
        *filter_entries(
            buckets,
            weights,
            (bucket_ids >= block.buckets[0]) & (bucket_ids <= block.buckets[-1]),
        )
    )


def _init_random_basis(
    spark: SparkSession, basis_size: int, buckets: np.ndarray, seed: int
) -> tuple[Blocks, np.ndarray]:
    """Return a random Gaussian starting basis and its Gram matrix."""

    def build_random_block(
        block_id: int, table: pa.Table
    ) -> tuple[CentroidMatrix, np.ndarray]:
        block_buckets = table["buckets"][0].values.to_numpy()
        weights = np.random.default_rng([seed, block_id]).normal(
            size=(basis_size, len(block_buckets))
        )
        return _build_block(block_buckets, weights), weights @ weights.T

    block_sizes = np.bincount(
        np.arange(len(buckets)) // block_length(spark, 2 * basis_size)
    )
    ranges = pa.table(
        {
            "block": np.arange(len(block_sizes), dtype=np.int32),
            "buckets": to_list_array(buckets, block_sizes),
        }
    )
    blocks, partial_grams = build_blocks(
        spark, len(block_sizes), build_random_block, spark.createDataFrame(ranges)
    )
    return blocks, sum(partial_grams).reshape(basis_size, basis_size)


def _transform_basis(
    spark: SparkSession,
    blocks: Blocks,
    output_coeffs: np.ndarray,
    *extra_coeffs: np.ndarray,
) -> tuple[Blocks, np.ndarray]:
    """Return the basis transformed by ``output_coeffs``, and a Gram matrix.

    The Gram matrix covers the new basis followed by the ``extra_coeffs`` combinations, which are not stored.
    """
    coeffs = np.vstack([output_coeffs, *extra_coeffs])

    def transform_block(
        block_id: int, _: pa.Table
    ) -> tuple[CentroidMatrix, np.ndarray]:
        weights = coeffs @ (block := blocks[block_id]).weights
        return (
            _build_block(block.buckets, weights[: len(output_coeffs)]),
            weights @ weights.T,
        )

    transformed, partial_grams = build_blocks(spark, blocks.count, transform_block)
    return transformed, sum(partial_grams).reshape(len(coeffs), -1)


def _apply_gram_operator(
    vectors: DataFrame, trial_basis: Blocks, coeffs: np.ndarray
) -> tuple[Blocks, np.ndarray, np.ndarray]:
    """Transform the trial basis by ``coeffs`` and stack the result on top of its images under the Gram operator.

    A basis vector's image is the sum of all input vectors, each weighted by its projection onto that basis
    vector. Also returns the inner products of the basis with itself and with the images.
    """
    sum_cols = [f"d{i}" for i in range(len(coeffs))]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for window in windows(
            (batch.columns for batch in batches), _MAX_BUFFERED_ENTRIES
        ):
            block_slices, dots = [], 0
            for block in trial_basis:
                block_slices.append(_slice_to_block(block, *window))
                dots = dots + block_slices[-1].dots(block)
            coords = coeffs @ dots.T
            for block_id, block_slice in enumerate(block_slices):
                sums = (
                    block_slice.combined(row_weights).astype(float, copy=False)
                    for row_weights in coords
                )
                columns = [
                    np.full(len(block_slice.buckets), block_id, np.int32),
                    block_slice.buckets,
                    *sums,
                ]
                yield pa.record_batch(columns, ["block", "bucket", *sum_cols])

    def build_stacked_block(
        block_id: int, batches: Iterator[pa.RecordBatch]
    ) -> tuple[CentroidMatrix, np.ndarray]:
        block = trial_basis[block_id]
        basis, images = np.vsplit(
            stacked := np.zeros((2 * len(coeffs), len(block.buckets))), 2
        )
        np.matmul(coeffs, block.weights, out=basis)
        for batch in batches:
            indices = block.buckets.searchsorted(batch["bucket"].to_numpy())
            for image, name in zip(images, sum_cols):
                image[indices] = batch[name].to_numpy()
        return _build_block(block.buckets, stacked), basis @ stacked.T

    schema = "block int, bucket int" + "".join(f", {name} double" for name in sum_cols)
    sums = (
        vectors.select(*VECTOR_COLUMNS)
        .mapInArrow(compute_partial_sums, schema)
        .groupBy("block", "bucket")
        .sum(*sum_cols)
    )
    sums = sums.toDF("block", "bucket", *sum_cols)
    blocks, partial_products = build_blocks_streaming(
        vectors.sparkSession, trial_basis.count, build_stacked_block, sums
    )
    return blocks, *np.hsplit(sum(partial_products).reshape(len(sum_cols), -1), 2)
