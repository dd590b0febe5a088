"""Tests that streaming jobs recover from crashes and do not depend on micro-batch boundaries."""

import datetime
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, dayofmonth

from tests import brute_force as brute
from tests.support import assert_same_rows, read_rows, run_sql, write_rows
from topicmill.queries import streams_sql
from topicmill.queries.inputs import load_start_centroids
from topicmill.sources.snapshots import SnapshotStore
from topicmill.sources.tables import SCHEMAS, read_table
from topicmill.streaming.common import STATE_STORE_DEFAULTS
from topicmill.streaming.corpus import CorpusStream, FrequencyStream
from topicmill.streaming.kmeans import StreamingKMeans
from topicmill.streaming.replay import replay_table
from topicmill.streaming.topics import (
    AssignmentStream,
    ClusterTotalStream,
    DailyTopicStream,
)


def expected_daily_centroids(changes, data_dir):
    documents = brute.get_long_texts(
        [change for change in changes if not change["deleted"]], "change_id"
    )
    return brute.daily_kmeans(documents, read_rows(data_dir, "start_centroids"))


def write_feed_batch(landing_dir, batch_id, changes):
    (landing_dir / str(batch_id)).mkdir(parents=True)
    write_rows(landing_dir / str(batch_id), "review_feed", changes)


def read_feed_stream(spark, landing_dir):
    return (
        spark.readStream.schema(SCHEMAS["review_feed"])
        .option("recursiveFileLookup", True)
        .parquet(str(landing_dir))
    )


def crash_and_restart(job, stream, monkeypatch):
    """Crash the job between the snapshot commit and the checkpoint commit, then restart it."""
    original_commit = SnapshotStore.commit

    def commit_then_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(SnapshotStore, "commit", commit_then_crash)
        job.start(stream).awaitTermination()
    job.start(stream).awaitTermination()


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (FrequencyStream, streams_sql.FEED_FREQUENCIES),
        (AssignmentStream, streams_sql.CURRENT_TOPICS),
        (DailyTopicStream, streams_sql.DAILY_TOPICS),
        (StreamingKMeans, None),
    ],
    ids=["frequencies", "assignments", "daily topics", "k-means"],
)
def test_recovers_from_crash_before_checkpoint_commit(
    spark, odd_dir, tmp_path, monkeypatch, job_type, sql
):
    changes = sorted(
        read_rows(odd_dir, "review_feed"), key=lambda row: row["received_at"]
    )
    landing_dir = tmp_path / "in"
    job = job_type(
        spark if job_type is FrequencyStream else load_start_centroids(spark, odd_dir),
        str(tmp_path / "job"),
    )
    write_feed_batch(landing_dir, 0, changes[:50])
    job.start(read_feed_stream(spark, landing_dir)).awaitTermination()

    write_feed_batch(landing_dir, 1, changes[40:])
    crash_and_restart(job, read_feed_stream(spark, landing_dir), monkeypatch)

    assert_same_rows(
        job.read(),
        run_sql(sql, odd_dir) if sql else expected_daily_centroids(changes, odd_dir),
    )
    assert [spark.conf.get(name, None) for name in STATE_STORE_DEFAULTS] == [
        None
    ] * len(STATE_STORE_DEFAULTS)


def test_cluster_totals_recover_from_crash_and_preserve_state_partitions(
    spark, odd_dir, tmp_path, monkeypatch
):
    lines = [{"text": row["text"]} for row in read_rows(odd_dir, "corpus_lines")]
    landing_dir = tmp_path / "in"
    job = ClusterTotalStream(
        load_start_centroids(spark, odd_dir), str(tmp_path / "job")
    )
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    write_feed_batch(landing_dir, 0, lines[:30])
    job.start(
        read_feed_stream(spark, landing_dir), state_partitions=2
    ).awaitTermination()
    write_feed_batch(landing_dir, 1, lines[20:])
    crash_and_restart(job, read_feed_stream(spark, landing_dir), monkeypatch)

    assert_same_rows(job.read(), run_sql(streams_sql.DISTINCT_CLUSTER_TOTALS, odd_dir))
    assert sorted(
        path.name for path in tmp_path.glob("job/progress/state/0/[0-9]*")
    ) == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_day_split_across_batches_matches_single_update(spark, odd_dir, tmp_path):
    day_df = read_table(spark, odd_dir, "review_feed").filter(
        dayofmonth("received_at") == 2
    )
    result = replay_table(
        StreamingKMeans(load_start_centroids(spark, odd_dir), str(tmp_path)),
        day_df,
        col("change_id"),
    )
    assert_same_rows(
        result, expected_daily_centroids(day_df.toArrow().to_pylist(), odd_dir)
    )


def test_late_changes_count_towards_current_day(spark, odd_dir, tmp_path):
    changes = [
        row for row in read_rows(odd_dir, "review_feed") if row["received_at"].day <= 2
    ]
    job = StreamingKMeans(load_start_centroids(spark, odd_dir), str(tmp_path / "job"))
    for day in (2, 1):
        write_feed_batch(
            tmp_path / "in",
            day,
            [row for row in changes if row["received_at"].day == day],
        )
        job.start(read_feed_stream(spark, tmp_path / "in")).awaitTermination()
    same_day_changes = [
        row | {"received_at": datetime.datetime(2024, 1, 2)} for row in changes
    ]
    assert_same_rows(job.read(), expected_daily_centroids(same_day_changes, odd_dir))


def test_corpus_lines_are_written_once_when_a_batch_is_replayed(spark, tmp_path):
    # The reviews and the malformed line are synthetic test data.
    records = [
        json.dumps({"review_id": review_id, "text": "Word " * 51})
        for review_id in range(3)
    ]
    job = CorpusStream(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    stream = spark.readStream.text(str(landing_dir)).toDF("payload")

    (landing_dir / "first.json").write_text(
        "\n".join([records[0]] * 500 + ["{broken", records[1]])
    )
    job.start(stream).awaitTermination()
    for commit_file in (tmp_path / "job" / "progress" / "commits").iterdir():
        commit_file.unlink()
    (landing_dir / "second.json").write_text("\n".join(records))
    query = job.start(stream, interval="50 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert_same_rows(
        job.read(), [(review_id, " ".join(["word"] * 51)) for review_id in range(3)]
    )
