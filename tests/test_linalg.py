import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests import brute_force as brute
from topicmill.functions.batches import count_runs
from topicmill.functions.linalg import (
    COSINE,
    CentroidMatrix,
    DenseRows,
    SparseRows,
    iter_chunks,
)

WIDTH = 6
NARROW = np.arange(WIDTH)
WIDE = np.arange(WIDTH) * 100_000


def matrices(min_rows):
    return arrays(
        float,
        st.tuples(st.integers(min_rows, 7), st.just(WIDTH)),
        elements=st.integers(-2, 3),
    )


def to_list_arrays(points, buckets):
    nonzero_indices = [np.flatnonzero(point) for point in points]
    return (
        pa.array(
            [buckets[indices] for indices in nonzero_indices], pa.list_(pa.int32())
        ),
        pa.array(
            [point[indices] for point, indices in zip(points, nonzero_indices)],
            pa.list_(pa.float64()),
        ),
    )


def to_centroid_matrix(centroids, buckets):
    is_nonzero = centroids.any(axis=0)
    return CentroidMatrix(
        pa.array(range(len(centroids))),
        buckets[: len(is_nonzero)][is_nonzero],
        centroids[:, is_nonzero],
    )


@pytest.mark.parametrize(("kind", "buckets"), [(DenseRows, NARROW), (SparseRows, WIDE)])
@settings(deadline=None, database=None)
@given(points=matrices(0), centroids=matrices(1))
def test_distances_ties_and_sums_match_brute_force(kind, buckets, points, centroids):
    rows = kind(*to_list_arrays(points, buckets))
    matrix = to_centroid_matrix(centroids, buckets)
    labels, sq_dist = brute.nearest(points, centroids)
    nearest = rows.nearest(matrix)
    assert np.array_equal(
        rows.sq_distances(matrix), brute.sq_distances(points, centroids)
    )
    assert np.array_equal(nearest.position, labels) and np.array_equal(
        nearest.sq_dist, sq_dist
    )
    expected_sums = (labels == np.arange(len(centroids))[:, None]) @ points
    assert np.array_equal(
        rows.sums(labels, len(centroids)),
        expected_sums[:, np.searchsorted(buckets, rows.buckets)],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 3)).map(sorted)), st.integers(0, 2))
def test_run_lengths_are_counted_per_list(lists, offset):
    buckets, counts = count_runs(pa.array(lists, pa.list_(pa.int32()))[offset:])
    assert buckets.to_pylist() == [sorted(set(values)) for values in lists[offset:]]
    assert counts.to_pylist() == [
        [values.count(value) for value in sorted(set(values))]
        for values in lists[offset:]
    ]


def test_rounding_error_does_not_affect_tie_breaking():
    rows = SparseRows(*to_list_arrays(np.ones((1, WIDTH)), WIDE))
    for centroids in (
        [[0.1, 0.2, 0.7], [0.7, 0.2, 0.1]],
        [[0.7, 0.2, 0.1], [0.1, 0.2, 0.7]],
    ):
        assert rows.nearest(to_centroid_matrix(np.array(centroids), WIDE)).position == [
            0
        ]


def test_dense_distances_are_numerically_stable_far_from_origin():
    rng = np.random.default_rng(0)
    points = 1e9 + rng.normal(size=(50, WIDTH))
    centroids = 1e9 + rng.normal(size=(4, WIDTH))
    (rows,) = iter_chunks(*to_list_arrays(points, NARROW), clusters=4)
    nearest = rows.nearest(to_centroid_matrix(centroids, NARROW))
    labels, sq_dist = brute.nearest(points, centroids)
    assert np.array_equal(
        nearest.position, labels
    ) and nearest.sq_dist == pytest.approx(sq_dist)


def test_cosine_ignores_magnitude_and_is_zero_for_zero_vectors():
    rows = SparseRows(
        *to_list_arrays(np.array([[1.0, 0, 0], [0, 0, 0], [0, 0, 2]]), WIDE)
    )
    nearest = rows.nearest(
        to_centroid_matrix(np.array([[1.0, 1, 0], [0, 0, 0], [90, 0, 0]]), WIDE), COSINE
    )
    assert nearest.position.tolist() == [2, 0, 0] and nearest.cosine.tolist() == [
        1,
        0,
        0,
    ]


def test_chunking_preserves_all_rows_in_order():
    points = np.arange(1.0, 1001)[:, None]
    chunks = list(iter_chunks(*to_list_arrays(points, WIDE), clusters=100_000))
    assert len(chunks) > 1
    assert np.array_equal(
        np.concatenate([chunk.sq_norms for chunk in chunks]), points.ravel() ** 2
    )
