import tracemalloc

import numpy as np
import pytest

from tests.support import make_lines, collect_rows, make_vectors
from topicmill.functions.batches import to_list_array, windows
from topicmill.operators.directions import NotConverged, compute_truncated_svd, project
from topicmill.operators.relational import create_local_df
from topicmill.plans.topic_structure import merge_topics
from topicmill.runtime import MAX_MODEL_CELLS


@pytest.mark.parametrize("max_cells", [1000, 12], ids=["whole", "blocks"])
def test_projection_matches_numpy_svd_and_is_zero_beyond_rank(
    spark, set_conf, max_cells
):
    set_conf(MAX_MODEL_CELLS, max_cells)
    rng = np.random.default_rng(0)
    vectors = make_vectors(
        spark, points := rng.normal(size=(30, 2)) @ rng.normal(size=(2, 4))
    )
    coords = np.array(
        [
            row.coords
            for row in project(
                vectors, compute_truncated_svd(vectors, np.arange(4), 5)
            ).collect()
        ]
    )
    left_vectors, singular_values, _ = np.linalg.svd(points)
    assert np.abs(coords[:, :2]) == pytest.approx(
        np.abs(left_vectors[:, :2] * singular_values[:2])
    )
    assert coords[:, 2:].tolist() == [[0, 0, 0]] * 30


def test_svd_recovers_small_components_of_ill_conditioned_matrix(spark, set_conf):
    set_conf(MAX_MODEL_CELLS, 500)
    points = np.random.default_rng(1).normal(size=(90, 40)) * 0.8 ** np.arange(40)
    points[0, 7] = 1e6
    svd = compute_truncated_svd(
        make_vectors(spark, points), np.arange(40), 4, tolerance=1e-3
    )
    components = np.hstack([block.weights for block in svd.blocks])
    assert svd.blocks.count == 3 and components @ components.T == pytest.approx(
        np.eye(4), abs=1e-12
    )
    assert np.square(points @ components.T).sum(0) == pytest.approx(
        np.linalg.svd(points).S[:4] ** 2, rel=1e-3
    )


def test_svd_raises_when_not_converged(spark):
    vectors = make_vectors(spark, np.random.default_rng(2).normal(size=(60, 40)))
    with pytest.raises(NotConverged, match="2 scans"):
        compute_truncated_svd(vectors, np.arange(40), 2, tolerance=1e-6, max_scans=2)


def test_svd_does_not_materialize_components_on_driver(spark):
    rows = [([0, 2**18 - 1], [3.0, 4.0]), ([2**17], [2.0])]
    vectors = create_local_df(spark, rows, "buckets array<int>, weights array<double>")
    buckets = np.arange(2**18)
    tracemalloc.start()
    svd = compute_truncated_svd(vectors, buckets, 20)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5 * buckets.nbytes
    coords = np.abs([row.coords for row in project(vectors, svd).collect()])
    assert coords == pytest.approx(np.eye(2, 20) * [[5], [2]], abs=1e-3)


@pytest.mark.parametrize(
    ("texts", "nodes"), [([], []), (["a", "a"], [(1, None, 1, 0.0, None, ())])]
)
def test_merge_topics_with_fewer_than_two_distinct_vectors(spark, texts, nodes):
    assert collect_rows(merge_topics(make_lines(spark, texts), 32, 20)) == nodes


def test_window_size_is_bounded_regardless_of_batch_size():
    batches = [
        (to_list_array(np.arange(9 * num_rows), np.full(num_rows, 9)),) * 2
        for num_rows in (9, 9, 500, 1)
    ]
    sizes = [len(buckets) for buckets, _ in windows(batches, 100)]
    assert sum(sizes) == 519 and max(sizes) == 10
