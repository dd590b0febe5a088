import json
import random

import pytest

from tests import brute_force as brute
from tests.odd_tables import REQUESTS, generate_topic_text
from tests.support import assert_same_rows, make_lines, read_text_files, collect_rows
from topicmill import cli
from topicmill.operators.report import flatten_report
from topicmill.operators.seeding import TooFewVectors
from topicmill.plans import selection
from topicmill.plans.clustering import Corpus, Mode, Run, cluster_files
from topicmill.plans.requests import run_requests, validate_requests
from topicmill.plans.resumable import StateMismatch, resume_lloyd, run_lloyd
from topicmill.sources.snapshots import COMMIT_MARKER
from topicmill.sources.tables import read_table

TFIDF_RUN = Run(Mode.LLOYD_TFIDF, 2, 5)


@pytest.mark.parametrize(
    ("mode", "k", "iterations"),
    [("k", 2, 1), ("W", 0, 1), ("T", 2, -1), ("B", 2, 0), ("K", 2.0, 1)],
)
def test_invalid_arguments_are_rejected_before_spark_is_used(mode, k, iterations):
    with pytest.raises(ValueError):
        cluster_files(None, "missing", mode, k, iterations, "unused")


@pytest.mark.parametrize("text", ["", "a b\nb a\n"])
def test_too_few_distinct_vectors_raises_without_writing_report(spark, tmp_path, text):
    (tmp_path / "corpus.txt").write_text(text)
    with pytest.raises(TooFewVectors):
        cluster_files(
            spark,
            str(tmp_path / "corpus.txt"),
            "T",
            2,
            1,
            str(tmp_path / "report.json"),
        )
    assert not (tmp_path / "report.json").exists()


@pytest.mark.parametrize("mode", [Mode.KMEANS, Mode.BISECTING])
def test_estimator_modes_count_all_lines_and_rank_terms_by_total_weight(spark, mode):
    with Corpus(
        make_lines(spark, ["the pizza pizza crust"] * 3 + ["the hotel room"] * 2)
    ) as corpus:
        clusters = flatten_report(corpus.report(Run(mode, 4, 3))).select(
            "size", "error", "terms"
        )
        assert_same_rows(clusters, [(3, 0.0, ["pizza", "crust"]), (2, 0.0, ["room"])])


def test_request_statuses(spark, odd_dir, tmp_path):
    requests = read_table(spark, odd_dir, "run_requests")
    statuses = [request[-1] for request in REQUESTS]
    validation_errors = [
        status if status.startswith("bad") else None for status in statuses
    ]
    assert_same_rows(
        validate_requests(requests).select("request_id", "fault"),
        enumerate(validation_errors),
    )

    rejected = {
        request_id: status
        for request_id, status in enumerate(statuses)
        if status != "done"
    }
    results = run_requests(
        requests.filter(requests.request_id.isin(*rejected)),
        make_lines(spark, "ab"),
        str(tmp_path),
    )
    assert_same_rows(results.select("request_id", "status"), rejected.items())
    assert list(tmp_path.iterdir()) == []


def test_elbow_curve_skips_k_above_distinct_vector_count(spark):
    curve = selection.elbow_curve(
        make_lines(spark, ["a", "a a a", "a"]), Mode.LLOYD_COUNTS, [1, 2, 3], 5
    )
    assert collect_rows(curve) == [(1, 2.0, 2, 2), (2, 0.0, 1, 1)]


def test_restart_ties_are_broken_by_lowest_seed(spark):
    summary, _ = selection.compare_restarts(
        make_lines(spark, ["a", "b"]), TFIDF_RUN, [9, 3, 5]
    )
    assert collect_rows(summary.filter("is_best").select("run_seed")) == [(3,)]


def test_largest_cluster_of_duplicate_lines_is_not_split(spark):
    assignments = selection.split_largest(make_lines(spark, ["a", "a", "b"]), TFIDF_RUN)
    assert_same_rows(
        assignments.select("line_id", "sub_id"), [(0, None), (1, None), (2, None)]
    )


def list_committed_outputs(directory):
    return {marker.parent.name for marker in directory.glob(f"*/{COMMIT_MARKER}")}


def test_resume_skips_completed_iterations_and_uncommitted_snapshots(spark, tmp_path):
    rng = random.Random(3)
    corpus = brute.DenseCorpus(generate_topic_text(rng, "food", 12) for _ in range(60))
    expected_steps = brute.run_lloyd_on_distinct(corpus.tfidf, corpus.draws(), k=3)
    lines = make_lines(spark, corpus.texts)
    config = Run(Mode.LLOYD_TFIDF, 3, 20)
    state_dir = str(tmp_path)
    assert expected_steps[2].wsse > expected_steps[-1].wsse

    intermediate_centroids = run_lloyd(lines, state_dir, config, stop_after=2)
    assert_same_rows(
        intermediate_centroids.entries(),
        corpus.entries([1, 2, 3], expected_steps[2].centroids),
    )
    next(tmp_path.glob(f"v*2-*/{COMMIT_MARKER}")).unlink()
    expected = corpus.entries([1, 2, 3], expected_steps[-1].centroids)
    assert_same_rows(resume_lloyd(lines.repartition(2), state_dir).entries(), expected)
    committed = list_committed_outputs(tmp_path)
    assert sorted(int(name[1:9]) for name in committed) == list(range(len(committed)))

    assert_same_rows(run_lloyd(lines, state_dir, config).entries(), expected)
    assert list_committed_outputs(tmp_path) == committed
    for args in [
        (lines, state_dir, TFIDF_RUN),
        (lines, state_dir, config, 43),
        (lines.limit(59), state_dir, config),
    ]:
        with pytest.raises(StateMismatch):
            run_lloyd(*args)


def test_cli_end_to_end_from_export_to_report(spark, tmp_path):
    # The reviews and the truncated JSON record are synthetic.
    rng = random.Random(1)
    records = [
        json.dumps({"text": generate_topic_text(rng, topic).upper()})
        for topic in ["food", "hotel"] * 6
    ]
    (tmp_path / "export.json").write_text("\n".join([*records, '{"text": "cut']))
    export, corpus, quarantine, report = (
        str(tmp_path / name) for name in ["export.json", "corpus", "bad", "r.json"]
    )
    cli.main(["prepare", export, corpus, quarantine])
    cli.main(["cluster", corpus, "B", "2", "5", report])
    assert read_text_files(quarantine) == ['{"text": "cut']
    assert [
        cluster["size"]
        for cluster in json.loads((tmp_path / "r.json").read_text())["clusters"]
    ] == [6, 6]


def test_cli_lists_and_runs_named_jobs(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "elbow_sweep" in capsys.readouterr().out
    cli.main(["run", "bucket_terms", odd_dir, "--result", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).columns == ["bucket", "term", "n_terms"]


@pytest.mark.parametrize(
    "arguments",
    ["cluster in K 8 0 out", "run nothing data", "run bucket_terms data --output x"],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
