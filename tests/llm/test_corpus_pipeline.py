import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_best_fit, reference_pieces
from tests.support import assert_same_rows, read_rows, write_rows
from topicmill.llm.execution import materialize
from topicmill.operators.relational import create_local_df


def write_benchmark(spark, data_dir, items):
    create_local_df(spark, items, "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )


def test_every_stage_takes_effect_on_edge_case_rows(spark, tmp_path):
    # The email address is synthetic test data.
    extra_rows = [
        (20, generate_text(20, 99)),
        (21, generate_text(20, 99) + " more"),
        (22, generate_text(22, 50)),
    ]
    extra_rows.append((23, f"{generate_text(23, 20)} kilo@example.com"))
    write_benchmark(spark, tmp_path, [(1, generate_text(22, 12)), (2, None)])
    extra_columns = {
        "lang": when(col("doc_id") != 23, "ba"),
        "source": lit(None).cast("string"),
    }
    docs = (
        make_docs(spark, EDGE_CASE_ROWS + extra_rows)
        .withColumns(extra_columns)
        .withColumn("n_chars", lit(None).cast("bigint"))
    )
    docs, dropped_ids = with_conflicting_columns(docs), []
    *filters, (_, packing) = corpus_pipeline.STAGES
    for name, stage in filters:
        result = materialize(stage(spark, docs, str(tmp_path)), name)
        assert result.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in docs.select("doc_id")
                .exceptAll(result.select("doc_id"))
                .collect()
            )
        )
        docs = result
    assert dropped_ids == [[1, 2, 3, 7, 2**62], [4, 5, 21], [22], []]
    redacted = f"{generate_text(23, 20)} <EMAIL>"
    assert docs.filter("doc_id = 23").select("text", "n_chars").first() == (
        redacted,
        len(redacted),
    )

    packed = packing(spark, docs, str(tmp_path)).collect()
    assert_best_fit(packed, 1024)
    for doc_id, text in docs.select("doc_id", "text").collect():
        pieces = sorted((row.piece, row.ids) for row in packed if row.doc_id == doc_id)
        assert np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist() == [
            *reference_token_ids(text),
            2,
        ]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        # Texts without letters, plus texts that aren't in the labeled language.
        ("language_id", [0, 1, 2, 7, 9, 10]),
        ("jaccard_join", [4, 5]),
        ("decontamination", [3, 4, 5]),
        ("pii", []),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, dropped):
    write_benchmark(spark, tmp_path, [(None, generate_text(4, 12)), (2, None), (3, "")])
    extra_columns = (
        "if(doc_id IN (4, 5, -8), 'ba', NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    )
    docs = with_conflicting_columns(
        make_docs(spark, EDGE_CASE_ROWS).selectExpr("*", *extra_columns)
    )
    result = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)), name
    )
    if name == "packing":
        assert_same_rows(
            result.select("doc_id", "piece", "start", "length", "ids"),
            reference_pieces(EDGE_CASE_ROWS, 1024),
        )
    else:
        expected = [
            (*row, "mine") for i, row in enumerate(EDGE_CASE_ROWS) if i not in dropped
        ]
        assert_same_rows(result.select("doc_id", "text", "row"), expected)
        assert result.dtypes == docs.dtypes


def test_empty_tables(spark, tmp_path):
    write_rows(tmp_path, "documents", [])
    write_benchmark(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_retains_most_sample_documents(spark, sample_dir):
    packed = corpus_pipeline.run(spark, sample_dir).drop("ids").collect()
    assert_best_fit(packed, 1024)
    assert (
        0.75
        < len({row.doc_id for row in packed}) / len(read_rows(sample_dir, "documents"))
        < 0.95
    )
