import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.odd_tables import EDGE_CASE_LINES
from tests.support import (
    assert_same_rows,
    make_lines,
    read_rows,
    read_text_files,
    collect_rows,
)
from topicmill.operators.relational import create_local_df
from topicmill.queries import corpus, features, reviews
from topicmill.sources.reports import REPORT_SCHEMA, read_report, write_report
from topicmill.sources.review_json import parse_reviews
from topicmill.sources.snapshots import COMMIT_MARKER, SnapshotStore
from topicmill.sources.text_files import (
    BYTE_ORDER_MARK,
    read_lines,
    read_numbered_lines,
    write_lines,
)


def test_lines_round_trip_and_overwrite_previous_output(spark, tmp_path):
    texts = [f"{BYTE_ORDER_MARK}first", *EDGE_CASE_LINES, 'quote " and \\']
    write_lines(make_lines(spark, ["stale"]), "text", str(tmp_path), replace=True)
    write_lines(make_lines(spark, texts), "text", str(tmp_path), replace=True)
    assert_same_rows(read_lines(spark, str(tmp_path)), zip(texts))


def test_overwrite_keeps_old_data_on_failure_and_is_retryable_after_interruption(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "corpus"
    write_lines(make_lines(spark, ["old"]), "text", str(output_dir), replace=True)
    with pytest.raises(PySparkException, match="lost the disk"):
        write_lines(
            spark.sql("SELECT string(raise_error('lost the disk')) text"),
            "text",
            str(output_dir),
            replace=True,
        )
    assert collect_rows(read_lines(spark, str(output_dir))) == [("old",)]

    def simulate_interrupted_write(*args, **kwargs):
        for file in output_dir.iterdir():
            file.unlink()
        (output_dir / "_temporary").mkdir()
        raise RuntimeError("killed")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="killed"):
        patch.setattr(DataFrameWriter, "save", simulate_interrupted_write)
        write_lines(make_lines(spark, ["new"]), "text", str(output_dir), replace=True)
    write_lines(make_lines(spark, ["new"]), "text", str(output_dir), replace=True)
    assert collect_rows(read_lines(spark, str(output_dir))) == [("new",)]


def test_oversized_number_nulls_only_its_own_field(spark):
    # Synthetic test record.
    digits = "9" * 1200
    payload = f'{{"review_id": 1, "text": "\\" {digits}", "user_id": {digits}}}'
    raw_df = create_local_df(spark, [(payload,)], "payload string")
    parsed_df = parse_reviews(raw_df).select(
        "malformed", "review_id", "user_id", "text"
    )
    assert collect_rows(parsed_df) == [(False, 1, None, f'" {digits}')]


def test_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_lines(make_lines(spark, ["a"]), "text", str(target), replace=True)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "split_bytes", [64, 1 << 20], ids=["many splits per file", "many files per task"]
)
def test_lines_are_numbered_across_files_in_filename_order(
    spark, set_conf, tmp_path, split_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    set_conf("spark.sql.files.minPartitionNum", 1)
    set_conf("spark.sql.files.openCostInBytes", 0)
    files = {
        "a.txt": ["", "x"],
        "b.txt": [],
        "c d.txt": [f"line {n}" * (n % 13) for n in range(40)],
        "c!.txt": ["x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    expected = enumerate((line for name in sorted(files) for line in files[name]), 1)
    assert_same_rows(read_numbered_lines(spark, str(tmp_path)), expected)
    assert_same_rows(
        read_numbered_lines(spark, str(tmp_path)).filter("text = 'x'"),
        [(2, "x"), (43, "x")],
    )


def test_report_is_one_valid_json_file(spark, tmp_path):
    path = tmp_path / "deep" / "report.json"
    terms = ['say"what', "back\\slash", "café", "", "tab\t"]
    for row in [
        ("old", 1.0, []),
        ("K-Means", 0.1 + 0.2, [dict(id=1, size=2**40, error=0.0, terms=terms)]),
    ]:
        write_report(create_local_df(spark, [row], REPORT_SCHEMA), str(path))
    assert json.loads(path.read_text(encoding="utf-8")) == dict(
        zip(["algorithm", "WSSE", "clusters"], row)
    )
    assert collect_rows(read_report(spark, str(path))) == collect_rows([row])


def test_non_standard_json_is_flagged_as_malformed(spark):
    # Synthetic test records.
    cases = {
        '{"review_id":1,"stars":NaN}': (True, None),
        '{"review_id":01}': (True, None),
        '{"review_id":1,}': (True, None),
        '{"review_id":1},{"_end_of_line":0}]': (True, None),
        '{"review_id":1,"extra":1,"extra":2,"_end_of_line":"x"}': (False, 1),
        '{"review_id":1e2}': (False, None),
    }
    parsed_df = parse_reviews(create_local_df(spark, zip(cases), "payload string"))
    assert collect_rows(parsed_df.select("malformed", "review_id")) == list(
        cases.values()
    )


def test_snapshot_store_skips_uncommitted_versions(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "state"))
    with pytest.raises(FileNotFoundError):
        store.current()
    for version in (9, 10, 10, 11):
        store.commit(version, {"numbers": spark.range(version)}, note=f"n{version}")
    next(tmp_path.glob(f"state/v*11-*/{COMMIT_MARKER}")).unlink()
    assert [snapshot.version for snapshot in store.newest_first()] == [10, 9]
    assert (
        store.current().facts == {"note": "n10"}
        and store.current().table("numbers").count() == 10
    )
    assert store.latest(before=9) is None


def test_snapshot_store_expires_only_its_own_commits(spark, tmp_path):
    SnapshotStore(spark, str(tmp_path)).commit(0, {})
    store = SnapshotStore(spark, str(tmp_path))
    for version in (1, 2, 3):
        store.commit(version, {})
    store.expire(before=3)
    assert [snapshot.version for snapshot in store.newest_first()] == [3, 0]


def test_dump_is_split_into_table_and_quarantine(spark, odd_dir, tmp_path):
    status_by_id = dict(
        collect_rows(
            corpus.load_review_dump(spark, odd_dir, str(tmp_path)).select(
                "dump_id", "status"
            )
        )
    )
    dump_rows = [
        (row["dump_id"], row["payload"], status_by_id[row["dump_id"]])
        for row in read_rows(odd_dir, "review_dump")
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "dump_id", "payload", "status"
    )
    assert_same_rows(quarantine_df, [row for row in dump_rows if row[2] != "ok"])
    assert spark.read.parquet(str(tmp_path / "reviews")).count() == list(
        status_by_id.values()
    ).count("ok")

    corpus.dump_to_corpus(spark, odd_dir, str(tmp_path / "text"))
    malformed = {
        payload
        for _, payload, status in dump_rows
        if status == "malformed" and payload.strip()
    }
    assert sorted(read_text_files(tmp_path / "text" / "quarantine")) == sorted(
        malformed
    )


def test_each_extract_is_written_to_its_own_directory(spark, sample_dir, tmp_path):
    rows = corpus.corpus_extracts(spark, sample_dir, str(tmp_path)).collect()
    for name in corpus.EXTRACT_SIZES:
        assert sorted(read_text_files(tmp_path / name)) == sorted(
            row.line for row in rows if row.extract_name == name
        )


def test_compact_vectors_decode_to_original_weights(spark, odd_dir, tmp_path):
    packed_df = features.pack_compact_vectors(spark, odd_dir, str(tmp_path))
    entries_df = packed_df.selectExpr(
        "line_id", "inline(arrays_zip(indices, weights)) AS (position, weight)"
    )
    decoded_df = entries_df.join(
        spark.read.parquet(str(tmp_path / "dictionary")), "position"
    )
    assert_same_rows(
        decoded_df.select("line_id", "bucket", "weight"),
        features.tfidf_weights(spark, odd_dir),
    )


def test_convert_vectors_writes_entries_and_quarantine(spark, odd_dir, tmp_path):
    converted_df = features.convert_vectors(spark, odd_dir, str(tmp_path))
    entries_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("entries", "quarantine")
    )
    assert_same_rows(
        entries_df,
        converted_df.selectExpr("vec_id", "inline(arrays_zip(indices, weights))"),
    )
    assert_same_rows(
        quarantine_df.select("vec_id"),
        converted_df.filter("not well_formed").select("vec_id"),
    )


def test_label_reviews_rerun_removes_stale_partitions(
    spark, set_conf, odd_dir, tmp_path
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    reviews.label_reviews_by_topic(spark, odd_dir, str(tmp_path))
    (tmp_path / "cluster_id=404").mkdir()
    rows = reviews.label_reviews_by_topic(spark, odd_dir, str(tmp_path)).collect()
    assert len(rows) == len({row.review_id for row in rows})
    assert {path.name for path in tmp_path.glob("cluster_id=*")} == {
        f"cluster_id={row.cluster_id}" for row in rows
    }
