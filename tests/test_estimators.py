import numpy as np
import pytest
from pyspark.ml.clustering import BisectingKMeans, KMeans
from tests.support import assert_same_rows, make_lines, collect_rows, make_vectors
from topicmill.functions.linalg import COSINE, EUCLIDEAN
from topicmill.operators.centroids import Centroids
from topicmill.operators.estimators import (
    ClusterTree,
    ModelTooLarge,
    _to_mllib_vectors,
    fit_bisecting,
    fit_kmeans,
)
from topicmill.operators.lloyd import Lloyd
from topicmill.operators.relational import create_local_df
from topicmill.plans.requests import run_requests
from topicmill.queries.inputs import line_tfidf
from topicmill.runtime import MAX_FITTED_CELLS, MAX_MODEL_CELLS, cached
from topicmill.sources.tables import SCHEMAS

parametrize_estimators = pytest.mark.parametrize("fit", [fit_kmeans, fit_bisecting])


def compute_sizes_and_wsse(model, vectors):
    rows = model.assign(vectors).select("cluster_id", "sq_dist").collect()
    sizes = np.bincount([row.cluster_id for row in rows])[1:]
    assert sorted(collect_rows(model.ids())) == [
        (cluster_id,) for cluster_id in range(1, len(sizes) + 1)
    ]
    return sorted(sizes), sum(row.sq_dist for row in rows)


@parametrize_estimators
@pytest.mark.parametrize("k", [4, 2_000_000_000])
def test_cluster_count_is_capped_at_distinct_vector_count(spark, fit, k):
    vectors = make_vectors(spark, [[1.1, 0]] * 3 + [[0, 2.3]] * 3)
    assert compute_sizes_and_wsse(fit(vectors, k, 3), vectors) == ([3, 3], 0)


@parametrize_estimators
@pytest.mark.parametrize(
    ("points", "k", "error"), [([1, 2, 6], 1, 14), ([0, 0, 0], 3, 0)]
)
def test_single_cluster_centroid_is_the_mean(spark, fit, points, k, error):
    vectors = make_vectors(spark, points)
    assert compute_sizes_and_wsse(fit(vectors, k), vectors) == ([3], error)


@parametrize_estimators
def test_empty_input_returns_no_clusters(spark, fit):
    assert fit(make_vectors(spark, []), 3).ids().count() == 0


@parametrize_estimators
def test_rejects_invalid_arguments(spark, fit):
    for k, iterations in [(0, 5), (2, 0)]:
        with pytest.raises(ValueError, match="at least 1"):
            fit(make_vectors(spark, [1]), k, iterations)


@parametrize_estimators
def test_fits_model_above_broadcast_limit(spark, set_conf, fit):
    set_conf(MAX_MODEL_CELLS, 1)
    vectors = make_vectors(spark, [1, 2, 3, 101, 103])
    assert compute_sizes_and_wsse(fit(vectors, 2, 5), vectors) == ([2, 3], 4)


def test_kmeans_returns_k_centroids_when_outliers_dominate_initialization(spark):
    vectors = make_vectors(spark, [30.0**power for power in range(8)])
    assert len(fit_kmeans(vectors, 7, 5)) == 7


def test_added_centroids_use_only_remaining_iterations(spark, monkeypatch):
    iteration_counts = []
    original_kmeans_fit = KMeans.fit
    original_lloyd_fit = Lloyd.fit

    def spy_kmeans_fit(*args):
        iteration_counts.append((model := original_kmeans_fit(*args)).summary.numIter)
        return model

    def spy_lloyd_fit(lloyd, *args):
        iteration_counts.append(lloyd.iterations)
        return original_lloyd_fit(lloyd, *args)

    monkeypatch.setattr(KMeans, "fit", spy_kmeans_fit)
    monkeypatch.setattr(Lloyd, "fit", spy_lloyd_fit)
    fit_kmeans(make_vectors(spark, [30.0**power for power in range(8)]), 7, 5)
    assert len(iteration_counts) == 2 and sum(iteration_counts) == 5


@parametrize_estimators
def test_broadcast_limit_does_not_affect_results(spark, set_conf, sample_dir, fit):
    with cached(line_tfidf(spark, sample_dir).drop("text")) as vectors:
        sizes, wsse = compute_sizes_and_wsse(fit(vectors, 8), vectors)
        set_conf(MAX_MODEL_CELLS, 40_000)
        model = fit(vectors, 8)
        assert getattr(model, "centres", model).matrix is None
        assert compute_sizes_and_wsse(model, vectors) == (sizes, pytest.approx(wsse))


@parametrize_estimators
def test_rejects_oversized_model(spark, set_conf, fit):
    set_conf(MAX_FITTED_CELLS, 4)
    with pytest.raises(ModelTooLarge, match="5 clusters"):
        fit(make_vectors(spark, [1, 2, 3, 4, 5]), 2_000_000_000)


def test_oversized_model_request_does_not_fail_other_requests(
    spark, set_conf, tmp_path
):
    set_conf(MAX_FITTED_CELLS, 8)
    requests = create_local_df(
        spark,
        [(1, "K", "2000000000", "5"), (2, "K", "1", "5")],
        SCHEMAS["run_requests"],
    )
    results = run_requests(requests, make_lines(spark, ["a", "b", "c"]), str(tmp_path))
    assert_same_rows(
        results.select("request_id", "status"), [(1, "too_many_clusters"), (2, "done")]
    )


def test_bisecting_reaches_k_leaves_when_one_branch_has_only_duplicates(spark):
    vectors = make_vectors(spark, [1000.1] * 30 + [1, 2, 11, 12, 31, 32])
    assert compute_sizes_and_wsse(fit_bisecting(vectors, 4, 5), vectors) == (
        [2, 2, 2, 30],
        pytest.approx(1.5),
    )


def test_tree_traversal_can_miss_nearest_leaf_and_breaks_ties_left(spark):
    centroids = {1: 5.0, 2: 0.0, 3: 10.0, 6: 5.5, 7: 20.0}
    table = create_local_df(
        spark,
        [(node, 0, value) for node, value in centroids.items()],
        SCHEMAS["start_centroids"],
    )
    tree = ClusterTree(Centroids.from_table(table), frozenset(centroids))
    vectors = make_vectors(spark, [4, 5, 6, 19])
    expected = [(0, 1, 16.0), (1, 1, 25.0), (2, 2, 0.25), (3, 3, 1.0)]
    assert_same_rows(
        tree.assign(vectors).select("vec_id", "cluster_id", "sq_dist"), expected
    )
    assert_same_rows(
        tree.node_totals(vectors).select("cluster_id", "size"),
        [(1, 4), (2, 2), (3, 2), (6, 1), (7, 1)],
    )


def test_bisecting_above_collect_limit_matches_mllib_without_calling_it(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    vectors = make_vectors(
        spark, rng.random((200, 50)) * (rng.random((200, 50)) < 0.15)
    ).repartition(4)
    expected = fit_bisecting(vectors, 7, 2)
    monkeypatch.setattr("topicmill.operators.estimators.MAX_COLLECTED_CELLS", 0)
    monkeypatch.setattr(BisectingKMeans, "fit", None)
    assert_same_rows(
        fit_bisecting(vectors, 7, 2).centres.entries(), expected.centres.entries()
    )


@pytest.mark.parametrize("metric", [EUCLIDEAN, COSINE])
def test_kmeans_matches_mllib_without_running_mllib_iterations(
    spark, monkeypatch, metric
):
    points = np.random.default_rng(8).normal(size=(120, 6))
    vectors = make_vectors(
        spark, points / np.linalg.norm(points, axis=1, keepdims=True)
    )
    expected = KMeans(k=3, maxIter=4, seed=1, distanceMeasure=metric).fit(
        _to_mllib_vectors(vectors, np.arange(6))
    )
    iteration_counts = []
    original_kmeans_fit = KMeans.fit

    def spy_kmeans_fit(*args):
        iteration_counts.append((model := original_kmeans_fit(*args)).summary.numIter)
        return model

    monkeypatch.setattr(KMeans, "fit", spy_kmeans_fit)
    assert fit_kmeans(vectors, 3, 4, 1, metric).matrix.weights == pytest.approx(
        np.array(expected.clusterCenters())
    )
    assert iteration_counts == [0]
