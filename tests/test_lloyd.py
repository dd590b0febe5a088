import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    make_centroids,
    make_lines,
    collect_rows,
    make_vectors,
)
from topicmill.functions.linalg import COSINE, EUCLIDEAN
from topicmill.functions.vectors import dense
from topicmill.operators.centroids import Centroids
from topicmill.operators.features import WORD_COUNTS, TextFeatures
from topicmill.operators.lloyd import Lloyd
from topicmill.operators.relational import create_local_df
from topicmill.operators.terms import top_terms
from topicmill.operators.vectors import distinct_vectors
from topicmill.plans.clustering import report_each_group
from topicmill.runtime import MAX_MODEL_CELLS, shared_folder

SIX_DOCUMENTS = [
    "pizza pizza crust",
    "pizza crust crust",
    "pizza crust pizza",
    "hotel room room",
    "hotel hotel room",
    "hotel pizza",
]


@pytest.mark.parametrize(
    ("use_idf", "collapse", "sizes", "errors", "terms"),
    [
        (
            False,
            True,
            [3, 2],
            [3.333333, 1.0],
            [("pizza", "crust", "hotel"), ("room",)],
        ),
        (False, False, [4, 2], [3.75, 1.0], [("pizza", "crust", "hotel"), ("room",)]),
        (
            True,
            True,
            [3, 2],
            [0.910595, 0.515542],
            [("crust", "pizza", "hotel"), ("room", "hotel")],
        ),
        (
            True,
            False,
            [4, 2],
            [0.974431, 0.515542],
            [("crust", "pizza", "hotel"), ("room", "hotel")],
        ),
    ],
)
def test_small_corpus_yields_expected_clusters(
    spark, use_idf, collapse, sizes, errors, terms
):
    lines_df = make_lines(spark, SIX_DOCUMENTS)
    vectors_df = (TextFeatures.tfidf(lines_df) if use_idf else WORD_COUNTS).transform(
        lines_df
    )
    initial_centroids = Centroids.from_vectors(
        vectors_df.filter("line_id in (0, 3)").withColumnRenamed(
            "line_id", "cluster_id"
        )
    )
    clustering = Lloyd().fit(
        distinct_vectors(vectors_df) if collapse else vectors_df, initial_centroids
    )
    assert clustering.last.sizes == sizes and clustering.last.errors == pytest.approx(
        errors, abs=1e-6
    )
    assert [
        row[1]
        for row in sorted(
            collect_rows(top_terms(clustering.centroids.entries(), lines_df))
        )
    ] == terms


@pytest.mark.parametrize(
    "max_cells", [1000, 12, 2], ids=["collected", "merged", "tables"]
)
def test_empty_cluster_keeps_previous_centroid(spark, set_conf, max_cells):
    set_conf(MAX_MODEL_CELLS, max_cells)
    snapshots = {}
    lloyd = Lloyd(
        2,
        after_move=lambda iteration, centroids: snapshots.update(
            {iteration: centroids.entries()}
        ),
    )
    clustering = lloyd.fit(
        make_vectors(spark, [10, 90, 100, 180, 190, 201]),
        make_centroids(spark, [10, 180, 201]),
    )
    assert [step.sizes for step in clustering.history] == [
        [2, 3, 1],
        [3, 0, 3],
        [3, 0, 3],
    ]
    assert [step.wsse for step in clustering.history] == pytest.approx(
        [12900, 6262, 15262 / 3]
    )
    assert_same_rows(snapshots[1], [(1, 0, 50.0), (2, 0, 470 / 3), (3, 0, 201.0)])
    assert_same_rows(
        clustering.centroids.entries(),
        [(1, 0, 200 / 3), (2, 0, 470 / 3), (3, 0, 571 / 3)],
    )
    assert_same_rows(
        clustering.totals(), [(1, 3, 14600 / 3), (2, 0, 0.0), (3, 3, 662 / 3)]
    )


def test_zero_iterations_assigns_without_updating_centroids(spark):
    clustering = Lloyd(0).fit(
        make_vectors(spark, [1, 4]), make_centroids(spark, [0, 2])
    )
    assert collect_rows(clustering.totals()) == [(1, 1, 1.0), (2, 1, 4.0)]
    assert collect_rows(clustering.centroids.entries()) == [(2, 0, 2.0)]


@pytest.mark.parametrize(
    ("max_cells", "partitions"), [(10_000, 1), (60, 7)], ids=["one team", "two teams"]
)
def test_fit_many_matches_independent_runs(spark, set_conf, max_cells, partitions):
    set_conf(MAX_MODEL_CELLS, max_cells)
    points = np.random.default_rng(2).normal(size=(80, 3))
    initializations = [points[:k] for k in (1, 4, 2)]
    vectors_df = make_vectors(spark, points).repartition(partitions)
    runs = Lloyd(4, count_moves=True).fit_many(
        vectors_df, [make_centroids(spark, init) for init in initializations]
    )
    for clustering, init in zip(runs, initializations):
        steps = brute.run_lloyd(points, init, 4)
        reassignments = [None] + [
            (after.labels != before.labels).sum()
            for before, after in zip(steps, steps[1:])
        ]
        assert clustering.centroids.matrix.weights == pytest.approx(steps[-1].centroids)
        assert [step.moved for step in clustering.history] == reassignments[
            : len(clustering.history)
        ]
    assert runs[0].iterations == 1


def test_query_plans_stay_small_over_many_iterations_above_broadcast_limit(
    spark, set_conf
):
    set_conf(MAX_MODEL_CELLS, 2)
    points = np.arange(1.0, 400)[:, None] ** 1.1
    clustering = Lloyd(25).fit(
        make_vectors(spark, points), make_centroids(spark, points[:6])
    )
    assert clustering.iterations == 25
    assert clustering.last.errors == pytest.approx(
        brute.run_lloyd(points, points[:6], 25)[-1].errors
    )


@pytest.mark.parametrize("count_moves", [False, True])
def test_broadcast_and_non_broadcast_plans_converge_identically(
    spark, set_conf, count_moves
):
    def fit_and_get_history():
        clustering = Lloyd(count_moves=count_moves).fit(
            make_vectors(spark, [1, 2, 3, 9]), make_centroids(spark, [1, 2])
        )
        return [(step.sizes, step.moved) for step in clustering.history]

    broadcast_history = fit_and_get_history()
    set_conf(MAX_MODEL_CELLS, 1)
    assert fit_and_get_history() == broadcast_history and [
        sizes for sizes, _ in broadcast_history
    ] == [[1, 3], [2, 2], [3, 1], [3, 1]]


@pytest.mark.parametrize(
    ("metric", "max_cells"), [(EUCLIDEAN, 130), (COSINE, 100), (EUCLIDEAN, 250)]
)
def test_blockwise_fit_scans_once_per_step_without_caching(
    spark, set_conf, monkeypatch, tmp_path, metric, max_cells
):
    set_conf(MAX_MODEL_CELLS, max_cells)
    rng = np.random.default_rng(5)
    rows_read = spark.sparkContext.accumulator(0)
    points = (
        rng.random((70, 40)) * (rng.random((70, 40)) < 0.08)
        + np.eye(70, 40)
        + np.eye(70, 40, -40)
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    vectors_df = make_vectors(spark, points)
    initial_centroids = make_centroids(spark, points[:7])
    monkeypatch.setattr("topicmill.runtime.shared_folder", lambda spark: str(tmp_path))
    for method_name in ("persist", "checkpoint"):
        monkeypatch.setattr(type(vectors_df), method_name, None)
    vectors_df = vectors_df.mapInArrow(count_rows, vectors_df.schema)
    clustering = Lloyd(3, metric, count_moves=True).fit(
        vectors_df, initial_centroids, np.arange(40)
    )
    steps = brute.run_lloyd(points, points[:7], 3, metric == COSINE)[
        : len(clustering.history)
    ]
    assert clustering.centroids.matrix is None and rows_read.value == 70 * len(steps)
    assert len(list(tmp_path.glob("topicmill/*"))) == 1
    assert [step.sizes for step in clustering.history] == [
        step.sizes.tolist() for step in steps
    ]
    assert clustering.last.moved == (steps[-1].labels != steps[-2].labels).sum()
    assert_same_rows(
        clustering.centroids.vectors().select("cluster_id", dense(40)),
        enumerate(steps[-1].centroids, 1),
    )


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="iterations"):
        Lloyd(-1)
    with pytest.raises(ValueError, match="metric"):
        Lloyd(metric="manhattan")
    with pytest.raises(ValueError, match="centroid"):
        Lloyd().fit(make_vectors(spark, [1]), make_centroids(spark, []))


GROUP_SIZES = {"large": 90, "middle": 25, "pair": 2, "single": 1}


def make_grouped_vectors(spark, points):
    group_names = np.repeat(list(GROUP_SIZES), list(GROUP_SIZES.values()))
    return (
        make_vectors(spark, points).withColumn(
            "town", lit(group_names.tolist())[col("vec_id")]
        ),
        group_names,
    )


def test_recovers_topics_per_language_despite_hash_collision(spark):
    # Synthetic texts: the two marker words hash to the same bucket, and document lengths differ by about 100x.
    rng, rows = np.random.default_rng(6), []
    for language, marker, doc_ids in (
        ("x", "eati", range(40)),
        ("y", "jarr", range(40, 70)),
    ):
        for rank, doc_id in enumerate(sorted(doc_ids, key=brute.draw)):
            words = [marker, "soup", "salad"] if rank % 2 else ["room", "bed", "pool"]
            rows.append(
                (
                    doc_id,
                    language,
                    " ".join(
                        rng.choice(words, 10_000 if rank in (4, 7) else 100 + rank)
                    ),
                )
            )
    report_df = report_each_group(
        create_local_df(spark, rows, "id bigint, lang string, text string"),
        "lang",
        "id",
        2,
        20,
    )
    topics = [(row.lang, row["size"], sorted(row.terms)) for row in report_df.collect()]
    hotel_topics = [
        ("x", 20, ["bed", "pool", "room"]),
        ("y", 15, ["bed", "pool", "room"]),
    ]
    assert_same_rows(
        topics,
        [
            ("x", 20, ["eati", "salad", "soup"]),
            ("y", 15, ["jarr", "salad", "soup"]),
            *hotel_topics,
        ],
    )
