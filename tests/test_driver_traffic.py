"""Test that iterative jobs keep large models in shared storage, off the driver. All texts are randomly generated."""

import numpy as np
import pytest

from tests.support import assert_same_rows, make_lines, collect_rows, make_vectors
from topicmill.operators import blocks
from topicmill.operators.estimators import fit_bisecting
from topicmill.operators.scans import Scanner
from topicmill.plans import selection
from topicmill.plans.clustering import Corpus, Mode, Run
from topicmill.plans.topic_structure import merge_topics
from topicmill.runtime import MAX_MODEL_CELLS

NUM_WORDS = 3000


@pytest.fixture
def lines(spark):
    rng = np.random.default_rng(0)
    # Overlap the texts' vocabularies so that clustering takes several iterations to converge.
    documents = (
        offset + rng.integers(0, NUM_WORDS // 5, 200)
        for offset in rng.integers(0, NUM_WORDS * 4 // 5, 90)
    )
    return make_lines(
        spark,
        [" ".join(f"w{word_id}" for word_id in document) for document in documents],
    )


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected to the driver."""
    sizes, dataframe_cls = [], type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(self):
        sizes.append((table := original_to_arrow(self)).nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return sizes


@pytest.fixture
def collected_by_scan(collected, set_conf, monkeypatch):
    """Record the bytes collected per k-means scan, lowering the size limit so that test models count as large."""
    sizes, original_scan = [], Scanner.scan

    def spy_scan(*args):
        collected.clear()
        totals = original_scan(*args)
        sizes.append(sum(collected))
        return totals

    set_conf(MAX_MODEL_CELLS, 20 * NUM_WORDS)
    monkeypatch.setattr(Scanner, "scan", spy_scan)
    return sizes


@pytest.fixture
def assert_driver_reads_no_model(spark, set_conf, monkeypatch, tmp_path):
    """Assert that the driver reads no model blocks when a job is rerun with a lower model size limit.

    The job must also return the same rows and leave ``remaining_files`` block files in shared storage.
    """
    driver_reads = []
    original_read_matrix = blocks.read_matrix

    def spy_read_matrix(directory, name):
        driver_reads.append(name)
        return original_read_matrix(directory, name)

    def check(job, remaining_files=0):
        expected = collect_rows(job())
        set_conf(MAX_MODEL_CELLS, 12 * NUM_WORDS)
        monkeypatch.setattr(blocks, "read_matrix", spy_read_matrix)
        monkeypatch.setattr(
            "topicmill.runtime.shared_folder", lambda spark: str(tmp_path)
        )
        assert_same_rows(job(), expected)
        assert expected and not driver_reads
        assert len(list(tmp_path.glob("topicmill/blocks-*/*"))) == remaining_files

    return check


@pytest.fixture
def assert_models_stay_away(collected, set_conf):
    """Assert that extra iterations collect no model to the driver under a lower model size limit.

    The job takes an iteration count, and must return the same rows as under the default limit.
    """

    def run_and_measure(job, iterations):
        collected.clear()
        return collect_rows(job(iterations)), sum(collected)

    def check(job):
        expected, _ = run_and_measure(job, 3)
        set_conf(MAX_MODEL_CELLS, 20 * NUM_WORDS)
        (_, short_run_bytes), (actual, long_run_bytes) = run_and_measure(
            job, 1
        ), run_and_measure(job, 3)
        assert long_run_bytes - short_run_bytes < 8 * NUM_WORDS
        assert_same_rows(actual, expected)

    return check


def test_cross_validation_does_not_collect_models_per_iteration(
    lines, assert_models_stay_away
):
    assert_models_stay_away(
        lambda iterations: selection.cross_validate(
            lines, Run(Mode.LLOYD_TFIDF, 2, iterations), 2
        )
    )


def test_elbow_curve_limits_bytes_collected_per_scan(lines, collected_by_scan):
    assert (
        selection.elbow_curve(lines, Mode.LLOYD_TFIDF, [1, 3], 2).first().largest == 90
    )
    assert max(collected_by_scan) < 1000


def test_compare_restarts_limits_bytes_collected_per_scan(lines, collected_by_scan):
    _, best_centroids = selection.compare_restarts(
        lines, Run(Mode.LLOYD_TFIDF, 2, 1), [1, 2]
    )
    assert len(best_centroids) == 2 and max(collected_by_scan) < 1000


def test_bisecting_report_limits_bytes_collected_per_scan(
    lines, collected_by_scan, monkeypatch
):
    monkeypatch.setattr("topicmill.operators.estimators.MAX_COLLECTED_CELLS", NUM_WORDS)
    with Corpus(lines) as corpus:
        clusters = corpus.report(Run(Mode.BISECTING, 3, 1)).first().clusters
    assert len(clusters) == 3 and sum(cluster["size"] for cluster in clusters) == 90
    assert max(collected_by_scan) < 1000


def test_merge_topics_limits_bytes_collected_per_scan(lines, collected_by_scan):
    assert merge_topics(lines, 4, 1).filter("parent_id IS NULL").first()["size"] == 90
    assert max(collected_by_scan) < 1000


def test_compare_weightings_limits_bytes_collected_per_scan(lines, collected_by_scan):
    assert (
        sum(row.n_lines for row in selection.compare_weightings(lines, 2, 1).collect())
        == 90
    )
    assert max(collected_by_scan) < 1000


def test_compare_coherence_limits_bytes_collected_per_scan(lines, collected_by_scan):
    topics = selection.compare_coherence(
        lines, [Run(Mode.LLOYD_COUNTS, 2, 1)]
    ).collect()
    assert sum(row["size"] for row in topics) == 90 and max(collected_by_scan) < 1000


def test_elbow_curve_does_not_read_centroids_on_driver(
    lines, assert_driver_reads_no_model
):
    assert_driver_reads_no_model(
        lambda: selection.elbow_curve(lines, Mode.LLOYD_TFIDF, [1, 3], 2)
    )


def test_best_restart_centroid_table_is_built_on_executors(
    lines, assert_driver_reads_no_model
):
    config = Run(Mode.LLOYD_TFIDF, 5, 1)
    assert_driver_reads_no_model(
        lambda: selection.compare_restarts(lines, config, [1, 2])[1].table(),
        remaining_files=1,
    )


def test_high_dimensional_tree_is_fitted_and_applied_on_executors(
    lines, assert_driver_reads_no_model, monkeypatch
):
    monkeypatch.setattr("topicmill.operators.estimators.MAX_COLLECTED_CELLS", NUM_WORDS)
    with Corpus(lines) as corpus:
        vectors = corpus.members(Mode.BISECTING)
        assert_driver_reads_no_model(
            lambda: fit_bisecting(vectors, 3, 1).node_totals(vectors), remaining_files=1
        )


def test_tree_from_stored_centroids_is_unchanged_above_broadcast_limit(
    spark, set_conf, monkeypatch
):
    monkeypatch.setattr("topicmill.operators.estimators.MAX_COLLECTED_CELLS", 0)
    vectors = make_vectors(spark, np.random.default_rng(1).normal(size=(60, 10)))
    expected = collect_rows(fit_bisecting(vectors, 4, 1).centres.entries())
    set_conf(MAX_MODEL_CELLS, 30)
    centroids = fit_bisecting(vectors, 4, 1).centres
    assert centroids.matrix is None
    assert_same_rows(centroids.entries(), expected)


def test_merge_topics_does_not_read_centroids_on_driver(
    lines, assert_driver_reads_no_model
):
    assert_driver_reads_no_model(lambda: merge_topics(lines, 4, 1))


def test_compare_weightings_collects_only_document_frequencies(
    lines, collected, assert_driver_reads_no_model
):
    def compare():
        collected.clear()
        return selection.compare_weightings(lines, 2, 1)

    assert_driver_reads_no_model(compare, remaining_files=2)
    assert len([size for size in collected if size > 3 * NUM_WORDS]) == 1


def test_compare_coherence_collects_only_document_frequencies(
    lines, collected, assert_driver_reads_no_model
):
    def compare():
        collected.clear()
        return selection.compare_coherence(
            lines, [Run(Mode.LLOYD_COUNTS, 2, 1), Run(Mode.LLOYD_TFIDF, 2, 1)]
        )

    assert_driver_reads_no_model(compare)
    assert len([size for size in collected if size > 3 * NUM_WORDS]) == 1
