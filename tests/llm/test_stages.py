import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.llm.support import make_docs
from tests.support import assert_same_rows
from topicmill.llm.execution import own_steps, new_step_path, materialize
from topicmill.llm.stages import run_resumable, run_stages
from topicmill.runtime import shared_folder
from topicmill.sources.filesystem import FileSystem


def keep(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def fail(spark, docs, data_dir):
    return docs.filter(raise_error(lit("stopped")).isNull())


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    docs = materialize(make_docs(spark, "abcd"), "input")
    dirs = (str(tmp_path), str(tmp_path / "run"))
    with pytest.raises(PySparkException, match="stopped"):
        run_resumable(docs, [("first", keep("doc_id > 0")), ("second", fail)], *dirs)
    for second_stage in (keep("doc_id < 3"), fail):
        outcome = run_resumable(
            docs, [("first", fail), ("second", second_stage)], *dirs
        )
        assert outcome.rows == {"first": 3, "second": 2}
        assert_same_rows(outcome.result, [(1, "b"), (2, "c")])


def test_resume_rejects_changed_input_or_upstream_stages(spark, tmp_path):
    docs = materialize(make_docs(spark, "ab"), "input")
    dirs = (str(tmp_path), str(tmp_path / "run"))
    stages = [("first", keep("false")), ("second", keep("true"))]
    assert run_resumable(docs, stages, *dirs).rows == {"first": 0, "second": 0}
    with pytest.raises(ValueError, match="other input"):
        run_resumable(materialize(make_docs(spark, "xy"), "input"), stages, *dirs)
    with pytest.raises(ValueError, match="other stages"):
        run_resumable(docs, [("replaced", keep("true")), stages[1]], *dirs)


def add_a_file(file):
    file.with_name("more.parquet").write_bytes(file.read_bytes())


def write_again(file):
    os.utime(file, (0, file.stat().st_mtime + 60))


@pytest.mark.parametrize("change", [add_a_file, write_again, Path.unlink])
def test_resume_rejects_changes_to_source_tables(spark, tmp_path, change):
    docs = materialize(make_docs(spark, "ab"), "input")
    stages = [("only", keep("true"))]
    docs.write.parquet(str(tmp_path / "benchmark.parquet"))
    runs = [
        (str(tmp_path / "all"), None),
        (str(tmp_path / "named"), ["benchmark"]),
        (str(tmp_path / "none"), []),
    ]
    for run in runs:
        run_resumable(docs, stages, str(tmp_path), *run)
    change(next(tmp_path.glob("benchmark.parquet/part-*")))
    for run in runs[:2]:
        with pytest.raises(ValueError, match="other input"):
            run_resumable(docs, stages, str(tmp_path), *run)
    assert run_resumable(docs, [("only", fail)], str(tmp_path), *runs[2]).rows == {
        "only": 2
    }


def test_stages_clean_up_intermediate_tables_in_shared_folder(spark, tmp_path):
    def list_tables():
        return set(FileSystem(spark).names(f"{shared_folder(spark)}/topicmill"))

    def filter_and_materialize(spark, docs, data_dir):
        return materialize(materialize(docs, "step").filter("doc_id > 0"), "step")

    docs = make_docs(spark, "abc")
    stages = [("first", filter_and_materialize), ("second", filter_and_materialize)]
    initial_tables = list_tables()
    run_resumable(docs, stages, str(tmp_path), str(tmp_path / "run"))
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            docs,
            [*stages, ("third", lambda *args: fail(*args).collect())],
            str(tmp_path),
        )
    assert list_tables() == initial_tables
    assert_same_rows(run_stages(docs, stages, str(tmp_path)), [(1, "b"), (2, "c")])
    assert [name.partition("-")[0] for name in list_tables() - initial_tables] == [
        "second"
    ]


def test_step_paths_are_deleted_when_innermost_context_exits(spark):
    fs = FileSystem(spark)
    with own_steps(spark):
        with own_steps(spark):
            fs.write_text(inner_path := new_step_path(spark, "inner"), "")
        fs.write_text(outer_path := new_step_path(spark, "outer"), "")
        assert fs.exists(outer_path) and not fs.exists(inner_path)
    assert not fs.exists(outer_path)
