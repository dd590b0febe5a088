import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    make_centroids,
    make_lines,
    collect_rows,
    make_vectors,
)
from topicmill.functions.linalg import COSINE
from topicmill.functions.text import random_sort_key
from topicmill.operators.centroids import Centroids
from topicmill.operators.features import WORD_COUNTS
from topicmill.operators.relational import create_local_df
from topicmill.operators.seeding import (
    TooFewVectors,
    sample_initial_centroids,
    sample_seed_lines,
)
from topicmill.runtime import MAX_MODEL_CELLS


@pytest.fixture(params=["broadcast", "blocked"])
def plan(request, set_conf):
    if request.param == "blocked":
        set_conf(MAX_MODEL_CELLS, 1)
    return request.param


def test_both_plans_match_brute_force(spark, plan):
    rng = np.random.default_rng(1)
    points = rng.integers(-1, 3, (60, 3)).astype(float)
    centres = rng.integers(-1, 3, (5, 3)).astype(float)
    points[0] = centres[2] = 0
    centres[4] = centres[1]
    centroids = make_centroids(spark, centres)
    vectors = make_vectors(spark, points)
    assert (centroids.matrix is None) == (plan == "blocked")

    labels, sq_dist = brute.nearest(points, centres)
    assignments = centroids.assign(vectors)
    assert_same_rows(
        assignments.select("vec_id", "cluster_id", "sq_dist"),
        zip(range(60), labels + 1, sq_dist),
    )
    distances = centroids.with_distances(vectors).select("vec_id", "distances.sq_dist")
    assert_same_rows(distances, enumerate(brute.sq_distances(points, centres)))
    updated_centroids = centroids.moved_to_means(assignments)
    assert_same_rows(
        updated_centroids.table(),
        make_centroids(spark, brute.means(points, labels, centres)).table(),
    )


def test_cosine_assignment(spark, plan):
    centroids = make_centroids(spark, [[1, 1, 0], [50, 0, 0], [100, 0, 0]])
    assignments = centroids.assign(
        make_vectors(spark, [[1, 0, 0], [0, 0, 1]]), metric=COSINE
    )
    assert_same_rows(
        assignments.select("vec_id", "cluster_id", "cosine"), [(0, 2, 1.0), (1, 1, 0.0)]
    )


def test_text_assignment_breaks_ties_by_string_id_byte_order(spark, plan):
    rows = [
        (cluster_id, brute.bucket_of(word), 1.0)
        for cluster_id, word in [("é", "a"), ("a", "b"), ("Z", "c")]
    ]
    centroids = Centroids.from_table(
        create_local_df(spark, rows, "cluster_id string, bucket int, weight double")
    )
    assignments = centroids.assign(make_lines(spark, ["a", "a b", " "]), WORD_COUNTS)
    assert_same_rows(
        assignments.select("line_id", "cluster_id", "sq_dist"),
        [(0, "é", 0.0), (1, "a", 1.0), (2, "Z", 1.0)],
    )


def test_assignment_handles_large_distances(spark):
    assert (
        make_centroids(spark, [3e6, 2e6])
        .assign(make_vectors(spark, [0]))
        .first()
        .cluster_id
        == 2
    )


def test_assignment_is_null_without_centroids(spark):
    assignments = make_centroids(spark, []).assign(make_vectors(spark, [1]))
    assert collect_rows(assignments.select("cluster_id", "sq_dist")) == [(None, None)]


def test_zero_centroid_keeps_placeholder_row_in_table(spark):
    centroids = make_centroids(spark, [[0, 0], [0, 2]])
    assert collect_rows(centroids.table()) == [(1, 0, 0.0), (2, 1, 2.0)]
    assert collect_rows(centroids.entries()) == [(2, 1, 2.0)]


def test_large_table_is_collected_after_size_check(spark, monkeypatch):
    monkeypatch.setattr("topicmill.operators.centroids._SMALL_TABLE_ROWS", 2)
    assert make_centroids(spark, [[1, 2], [3, 4]]).matrix.weights.tolist() == [
        [1, 2],
        [3, 4],
    ]


@pytest.mark.parametrize("top_k_seeds", [1, 10], ids=["sort", "top-k"])
def test_sampling_skips_duplicate_vectors(spark, monkeypatch, top_k_seeds):
    monkeypatch.setattr("topicmill.operators.seeding._TOP_K_SEEDS", top_k_seeds)
    points_by_id = dict(zip(sorted(range(6), key=brute.draw), [5, 5, 0, 5, 7, 9]))
    vectors = make_vectors(spark, [points_by_id[vec_id] for vec_id in range(6)])
    sort_key = random_sort_key(col("vec_id"))
    assert collect_rows(sample_initial_centroids(vectors, sort_key, 3).table()) == [
        (1, 0, 5.0),
        (2, 0, 0.0),
        (3, 0, 7.0),
    ]
    with pytest.raises(TooFewVectors, match="only 4"):
        sample_initial_centroids(vectors, sort_key, 5)


def test_sampling_expands_search_when_first_rows_are_duplicates(spark):
    last_id = max(range(3000), key=brute.draw)
    vectors = make_vectors(
        spark, [2 if vec_id == last_id else 1 for vec_id in range(3000)]
    )
    assert collect_rows(
        sample_initial_centroids(vectors, random_sort_key(col("vec_id")), 2).table()
    ) == [(1, 0, 1.0), (2, 0, 2.0)]


def test_line_sampling_increases_threshold_until_k_distinct_vectors(spark):
    lines = make_lines(spark, ["a b", "b a"] * 1500 + ["c"])
    first_text = min(["a b", "b a"], key=brute.draw)
    expected = [
        {"a b": 0, "b a": 1, "c": 3000}[text]
        for text in sorted([first_text, "c"], key=brute.draw)
    ]
    seed_lines = sample_seed_lines(lines, WORD_COUNTS, "line_id", 2)
    assert_same_rows(seed_lines.select("cluster_id", "line_id"), enumerate(expected, 1))
    with pytest.raises(TooFewVectors, match="only 2"):
        sample_seed_lines(lines, WORD_COUNTS, "line_id", 3)
