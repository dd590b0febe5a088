import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests import brute_force as brute
from tests.support import assert_same_rows, make_centroids, make_lines, make_vectors
from topicmill.functions import linalg
from topicmill.functions.linalg import COSINE, EUCLIDEAN
from topicmill.operators.features import IdfModel
from topicmill.operators.lloyd import Lloyd
from topicmill.operators.scans import Scanner
from topicmill.operators.seeding import TooFewVectors
from topicmill.operators.views import FULL_VIEW, View
from topicmill.plans.clustering import Mode, Run
from topicmill.plans.selection import cross_validate
from topicmill.runtime import MAX_MODEL_CELLS

NUM_FOLDS = 2


def assign_fold(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % NUM_FOLDS


@pytest.mark.parametrize(
    ("max_cells", "metric"),
    [(1000, EUCLIDEAN), (120, COSINE), (30, EUCLIDEAN)],
    ids=["together", "teams", "blocks"],
)
def test_fit_many_on_views_matches_independent_fits(
    spark, set_conf, monkeypatch, max_cells, metric
):
    # Force several chunks per batch; each chunk must get the matching slice of the row mask.
    monkeypatch.setattr(linalg, "_CHUNK_CELLS", 1)
    rng = np.random.default_rng(3)
    points = rng.random((600, 4)) * (rng.random((600, 4)) < [1, 0.7, 0.5, 0.3])
    vectors = make_vectors(spark, points).coalesce(1)
    lloyd = Lloyd(2, metric, count_moves=True)
    row_filter = when(col("vec_id") > 290, True)
    views = [
        View(row_filter, IdfModel.fit(vectors.filter(row_filter))),
        FULL_VIEW,
        View(lit(False)),
    ]
    initial_centroids = make_centroids(spark, points[:3] / 2)
    expected_runs = [lloyd.fit(view.of(vectors), initial_centroids) for view in views]
    set_conf(MAX_MODEL_CELLS, max_cells)
    for actual, expected in zip(
        lloyd.fit_many(vectors, [initial_centroids] * 3, views=views),
        expected_runs,
        strict=True,
    ):
        assert_same_rows(
            *(
                [(step.sizes, step.errors, step.moved) for step in run.history]
                for run in (actual, expected)
            )
        )
        assert_same_rows(actual.centroids.entries(), expected.centroids.entries())


@pytest.mark.parametrize("mode", [Mode.LLOYD_COUNTS, Mode.LLOYD_TFIDF])
def test_folds_share_scans_but_deduplicate_vectors_independently(
    spark, monkeypatch, mode
):
    rng = np.random.default_rng(5)
    bases = [" ".join(rng.choice(list("abcdefghijkl"), 6)) for _ in range(14)]
    # Only the last line lacks "the", so that term has zero IDF only in the fold that holds this line out.
    texts = [
        *(base + " the" * repeats for base in bases for repeats in (1, 1, 2, 3)),
        *map("the {}".format, bases),
        "a b",
    ]
    corpus = brute.DenseCorpus(texts)
    folds = np.array([assign_fold(text) for text in texts])
    expected = []
    for fold in range(NUM_FOLDS):
        train_mask = folds != fold
        points = corpus.counts * (
            brute.idf(corpus.counts[train_mask]) if mode.uses_idf else 1.0
        )
        fitted = brute.run_lloyd_on_distinct(
            points[train_mask], np.array(corpus.draws())[train_mask]
        )[-1]
        labels, sq_dist = brute.nearest(points, fitted.centroids)
        for cluster in range(5):
            split_masks = (labels == cluster) & train_mask, (
                labels == cluster
            ) & ~train_mask
            expected.append(
                (
                    fold,
                    cluster + 1,
                    *(
                        x
                        for mask in split_masks
                        for x in (mask.sum(), sq_dist[mask].sum())
                    ),
                )
            )

    model_counts, scan = [], Scanner.scan
    monkeypatch.setattr(
        Scanner,
        "scan",
        lambda self, models: model_counts.append(len(models)) or scan(self, models),
    )
    result = cross_validate(make_lines(spark, texts), Run(mode, 5, 20), NUM_FOLDS)
    assert_same_rows(result.drop("matched_id", "jaccard"), expected)
    assert model_counts[0] == NUM_FOLDS + 1 and model_counts == sorted(
        model_counts, reverse=True
    )


def test_cross_validation_results_are_unchanged_above_broadcast_limit(spark, set_conf):
    texts = [
        " ".join(words)
        for words in np.random.default_rng(7).choice(list("abcdefgh"), (12, 5))
    ]
    lines = make_lines(spark, texts)
    config = Run(Mode.LLOYD_TFIDF, 2, 1)
    expected = cross_validate(lines, config, NUM_FOLDS).collect()
    set_conf(MAX_MODEL_CELLS, 4)
    assert_same_rows(cross_validate(lines, config, NUM_FOLDS), expected)


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="as many views"):
        Lloyd().fit_many(
            make_vectors(spark, [1]), [make_centroids(spark, [1])], views=[]
        )
    with pytest.raises(ValueError, match="at least 2 folds"):
        cross_validate(make_lines(spark, ["a"]), Run(Mode.LLOYD_TFIDF, 1, 1), 1)
    with pytest.raises(TooFewVectors):
        cross_validate(make_lines(spark, []), Run(Mode.LLOYD_TFIDF, 1, 1), NUM_FOLDS)
