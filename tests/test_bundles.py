import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force as brute
from tests.support import make_centroids, make_vectors
from topicmill.functions.batches import to_list_array
from topicmill.functions.linalg import (
    COSINE,
    EUCLIDEAN,
    CentroidMatrix,
    DenseRows,
    SparseRows,
)
from topicmill.operators import bundles
from topicmill.operators.bundles import BUNDLE_SETTINGS, build_bundles, pack, unpack
from topicmill.operators.lloyd import Lloyd

# Unevenly spaced points that converge slowly when the first few are the initial centroids, plus a final zero vector.
POINTS = np.vstack(
    [np.column_stack([np.arange(1.0, 90) ** 1.1, np.full(89, 40.0)]), [0, 0]]
)


def with_row_counter(vectors, rows_read):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return vectors.mapInArrow(count_rows, vectors.schema)


def get_cached_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


@pytest.mark.parametrize(
    ("width", "spacing", "kind"),
    [(3, 1, DenseRows), *((width, 9, SparseRows) for width in (255, 257, 65_537))],
)
def test_pack_unpack_round_trip_across_index_widths(width, spacing, kind):
    rng = np.random.default_rng(width)
    buckets = np.arange(width, dtype=np.int32) * spacing
    points = rng.normal(size=(5, width)) * (
        rng.random((5, width)) < [[0], [1], [0.5], [0], [0]]
    )
    is_nonzero = points != 0
    flags = rng.random((2, 5)) < 0.5
    arrays = [
        to_list_array(values, is_nonzero.sum(1))
        for values in (buckets[is_nonzero.nonzero()[1]], points[is_nonzero])
    ]
    batch = pa.record_batch(
        [*arrays, *flags], ["buckets", "weights", "first", "second"]
    )
    matrix = CentroidMatrix(pa.array([1, 2]), buckets, rng.normal(size=(2, width)))

    unpacked = list(
        unpack(
            [
                pa.concat_batches(
                    list(pack(build_bundles([batch, batch[:0], batch[3:]], 2), buckets))
                )
            ],
            buckets,
        )
    )
    assert kind in {type(vectors) for vectors, _ in unpacked}
    assert np.array_equal(
        np.hstack([included for _, included in unpacked]),
        np.hstack([flags, flags[:, 3:]]),
    )
    dot_products = np.vstack([vectors.dots(matrix) for vectors, _ in unpacked])
    assert dot_products == pytest.approx(
        np.vstack([points, points[3:]]) @ matrix.weights.T
    )


@pytest.mark.parametrize("metric", [EUCLIDEAN, COSINE])
def test_fit_reads_input_once_across_iterations(spark, monkeypatch, metric):
    monkeypatch.setattr(bundles, "BUNDLE_ENTRIES", 16)
    rows_read = spark.sparkContext.accumulator(0)
    initial_rdd_ids = get_cached_rdd_ids(spark)
    vectors = with_row_counter(make_vectors(spark, POINTS), rows_read)
    initial_centroids = make_centroids(spark, POINTS[:4])
    clustering = Lloyd(5, metric).fit(vectors, initial_centroids, np.arange(2))
    expected_steps = brute.run_lloyd(POINTS, POINTS[:4], 5, metric == COSINE)
    assert [step.sizes for step in clustering.history] == [
        step.sizes.tolist() for step in expected_steps
    ]
    assert clustering.centroids.matrix.weights == pytest.approx(
        expected_steps[-1].centroids
    )
    assert (
        rows_read.value == len(POINTS) and get_cached_rdd_ids(spark) <= initial_rdd_ids
    )


def test_evicted_bundles_are_recomputed(spark):
    rows_read = spark.sparkContext.accumulator(0)
    initial_rdd_ids = get_cached_rdd_ids(spark)

    def evict_cached_blocks(iteration, centroids):
        for rdd_id in (
            get_cached_rdd_ids(spark) - initial_rdd_ids if iteration == 2 else ()
        ):
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd_id, True
            )

    vectors = with_row_counter(make_vectors(spark, POINTS), rows_read)
    initial_centroids = make_centroids(spark, POINTS[:4])
    clustering = Lloyd(5, after_move=evict_cached_blocks).fit(
        vectors, initial_centroids, np.arange(2)
    )
    assert clustering.last.errors == pytest.approx(
        brute.run_lloyd(POINTS, POINTS[:4], 5)[-1].errors
    )
    assert rows_read.value == 2 * len(POINTS)


def test_interrupted_fit_releases_cache_and_restores_conf(spark):
    def interrupt(iteration, centroids):
        raise InterruptedError

    initial_rdd_ids = get_cached_rdd_ids(spark)
    initial_conf = [spark.conf.get(key, None) for key in BUNDLE_SETTINGS]
    with pytest.raises(InterruptedError):
        Lloyd(after_move=interrupt).fit(
            make_vectors(spark, POINTS), make_centroids(spark, POINTS[:4])
        )
    assert (
        get_cached_rdd_ids(spark) <= initial_rdd_ids
        and [spark.conf.get(key, None) for key in BUNDLE_SETTINGS] == initial_conf
    )


def test_empty_table(spark):
    clustering = Lloyd().fit(
        make_vectors(spark, POINTS).filter("vec_id < 0"),
        make_centroids(spark, POINTS[:2]),
    )
    assert clustering.last.sizes == [
        0,
        0,
    ] and clustering.centroids.matrix.weights == pytest.approx(POINTS[:2])
