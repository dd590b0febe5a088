import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    make_centroids,
    make_lines,
    collect_rows,
    make_vectors,
)
from topicmill.operators import quality, sketches
from topicmill.operators.agreement import with_adjusted_rand, with_purity_and_nmi
from topicmill.operators.relational import create_local_df
from topicmill.operators.reviews import describe_groups, predict_labels
from topicmill.operators.terms import distinctive_terms


def assigned(spark, points, centroids):
    return make_centroids(spark, centroids).assign(make_vectors(spark, points))


def test_single_cluster_has_zero_silhouette_and_null_separation(spark):
    assignments_df = assigned(spark, [1, 3], [0, 100])
    assert collect_rows(quality.silhouette(assignments_df)) == [(1, 2, 0.0, 0.0)]
    assert collect_rows(quality.approx_silhouette(assignments_df, "vec_id")) == [
        (1, 2, 0.0)
    ]
    assert collect_rows(quality.compute_separation(assignments_df)) == [
        (1, 1.0, None, None, None)
    ]


def test_silhouette_is_zero_for_singleton_and_one_for_duplicates(spark):
    assignments_df = assigned(spark, [0.1, 0.1, 0.1, 9], [0, 10])
    assert_same_rows(
        quality.silhouette(assignments_df), [(1, 3, 1.0, 0.75), (2, 1, 0.0, 0.75)]
    )


@pytest.mark.parametrize("copies", [0, 800, 1700])
def test_approx_silhouette_is_robust_to_duplicates_and_large_norms(spark, copies):
    rng = np.random.default_rng(6)
    centroids = 3 * np.eye(20)[:3]
    points = (centroids[rng.integers(0, 3, 2400)] + rng.normal(size=(2400, 20))) * (
        0.5 + rng.pareto(2, (2400, 1))
    )
    points[:copies] = points[copies]
    labels, _ = brute.nearest(points, centroids)
    scores = brute.compute_silhouettes(points, labels, squared=False)
    estimates_df = quality.approx_silhouette(
        assigned(spark, points, centroids), "vec_id"
    ).orderBy("cluster_id")
    expected = [scores[labels == label].mean() for label in range(3)]
    assert [row.silhouette for row in estimates_df.collect()] == pytest.approx(
        expected, abs=0.02
    )


@pytest.mark.parametrize(
    ("size", "threshold"), [(1, 1), (99, 99), (100, 99), (101, 100), (300, 297)]
)
def test_outlier_threshold_is_the_exact_order_statistic(spark, size, threshold):
    assignments_df = spark.range(1, size + 1).withColumns(
        {"cluster_id": lit(1), "sq_dist": col("id").cast("double")}
    )
    outliers_df = quality.find_outliers(assignments_df, "id").select("id", "threshold")
    assert_same_rows(
        outliers_df,
        [(row_id, float(threshold)) for row_id in range(threshold, size + 1)],
    )


@pytest.mark.parametrize(
    ("cells", "rand", "purity", "nmi"),
    [
        ([(1, 1, 1)], 1.0, 1.0, 1.0),
        ([(1, 1, 10**11 + 7)], 1.0, 1.0, 1.0),
        ([(1, 2, 5), (2, 1, 3)], 1.0, 1.0, 1.0),
        ([(1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 2, 1)], -0.5, 0.5, 0.0),
    ],
)
def test_agreement_metrics_edge_cases(spark, cells, rand, purity, nmi):
    contingency_df = create_local_df(spark, cells, "a int, b int, n bigint")
    scored_df = with_purity_and_nmi(
        with_adjusted_rand(contingency_df, "a", "b", "n"), "a", "b", "n"
    )
    assert_same_rows(scored_df, [(*cell, rand, purity, nmi) for cell in cells])


def test_distinctive_terms_of_single_cluster_are_its_most_frequent(spark):
    lines_df = make_lines(spark, ["b a a", "b  c", " ", "b"]).withColumn(
        "cluster_id", lit(1)
    )
    assert_same_rows(
        distinctive_terms(lines_df, n=2),
        [(1, 1, "b", 3, 0, 0.75), (1, 2, "a", 1, 0, 0.25)],
    )


def test_predicts_null_without_training_labels(spark):
    lines_df = make_lines(spark, ["a", "b"]).withColumn(
        "category", lit(None).cast("string")
    )
    assert_same_rows(
        predict_labels(lines_df, "line_id", "category"),
        [(0, None, None), (1, None, None)],
    )


def test_group_with_only_zero_idf_words_has_no_terms(spark):
    lines_df = make_lines(spark, ["a", "a a"]).withColumn("shop", lit(1))
    assert collect_rows(describe_groups(lines_df, "shop")) == [(1, 2, 0, ())]


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    remainder = col("id") % 1000
    word = (
        when(remainder < 5, "frequent")
        .when(remainder < 8, "rare")
        .otherwise(col("id").cast("string"))
    )
    lines_df = spark.range(200_000).select(
        lit(1).alias("cluster_id"), word.alias("text")
    )
    assert collect_rows(sketches.frequent_terms(lines_df)) == [
        (1, "frequent", pytest.approx(1000, abs=100), 200_000)
    ]
