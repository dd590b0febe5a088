import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    make_empty_docs,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan
from topicmill.llm.arrays import lengths_to_offsets
from topicmill.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    mark_contamination,
)
from topicmill.llm.execution import own_steps, new_step_path
from topicmill.llm.queries import benchmark_overlap
from topicmill.llm.queries_sql import BENCHMARK_OVERLAP
from topicmill.llm.wu_manber import Strings, WuManber
from topicmill.operators.relational import create_local_df
from topicmill.runtime import MAX_LOOKUP_BYTES
from topicmill.sources.filesystem import FileSystem

BENCHMARK_ITEMS = [
    (10, "; ".join(generate_text(4, 40).upper().split()[5:20])),
    (9, " ".join(generate_text(4, 40).split()[30:])),
    (9, " ".join(generate_text(8, 30_000).split()[-12:])),
    (3, " ".join(generate_text(6, 30).split()[:9]) + " differs"),
    (None, "One!"),
    (5, "it S"),
    (6, None),
    (7, "..."),
]


def reference_contamination(text):
    def split_words(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = split_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_words(item_text)
        width = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) * (width > 0)):
            if tuple(words[start : start + width]) in ngrams:
                hits.update(range(start, start + width))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), sorted(hits), sorted(matched_ids)


def make_benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def occurrences(patterns, data):
    offsets = lengths_to_offsets([len(pattern) for pattern in patterns])
    matches = WuManber(
        Strings(b"".join(patterns), offsets[:-1], np.diff(offsets))
    ).search(data)
    return sorted(
        (start, patterns[i])
        for starts, pattern_ids in matches
        for start, i in zip(starts, pattern_ids)
    )


@settings(deadline=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=20), min_size=1),
    st.text("ab", max_size=60),
    st.integers(1, 60),
)
def test_search_finds_every_occurrence(patterns, text, repeats):
    patterns, data = [pattern.encode() for pattern in patterns], (
        text * repeats + "".join(patterns)
    ).encode()
    expected = [
        (start, word)
        for start in range(len(data))
        for word in patterns
        if data.startswith(word, start)
    ]
    assert occurrences(patterns, data) == sorted(expected)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Strings, "hashes", lambda strings: np.zeros(len(strings.sizes), np.uint64)
    )
    index = BenchmarkIndex(
        pa.array("abc"), pa.array(["same stem", "same stem one", "same stem two"]), 10
    )
    _, hit_words, item_ids = index.scan(pa.array(["same stem six", "a same stem two"]))
    assert hit_words.to_pylist() == [[0, 1], [1, 2, 3]] and item_ids.to_pylist() == [
        ["a"],
        ["a", "c"],
    ]


def test_items_with_shared_prefix_add_no_comparisons(monkeypatch):
    prefix = "which of the following statements about this passage is"
    comparison_counts = []
    original_equals = Strings.equals
    texts = pa.array(
        [
            f"{generate_text(seed, 20)} {prefix} answer{seed % 2 * 50_000 + seed}"
            for seed in range(100)
        ]
    )

    def counting_equals(left, right):
        comparison_counts[-1] += len(left.sizes)
        return original_equals(left, right)

    for n_items in (100, 10_000):
        item_ids = [str(i) for i in range(n_items)]
        index = BenchmarkIndex(
            pa.array(item_ids),
            pa.array(f"{prefix} answer{item_id}" for item_id in item_ids),
            10,
        )
        with monkeypatch.context() as patch:
            patch.setattr(Strings, "equals", counting_equals)
            comparison_counts.append(0)
            assert index.scan(texts)[2].to_pylist() == [
                [] if seed % 2 else [str(seed)] for seed in range(100)
            ]
    assert comparison_counts == [50, 50]


@pytest.mark.parametrize("index_bytes", [1 << 20, 100])
def test_edge_cases_match_reference_in_single_and_multiple_passes(spark, index_bytes):
    marked = mark_contamination(
        make_edge_case_docs(spark),
        make_benchmark(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS),
        index_bytes=index_bytes,
    )
    expected = [
        (doc_id, *reference_contamination(text), "mine")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        marked.select("doc_id", "n_words", "hit_words", "item_ids", "_earlier"),
        expected,
    )


def test_sharded_index_materializes_only_hits_and_joins_without_broadcast(
    spark, set_conf
):
    set_conf(MAX_LOOKUP_BYTES, 0)
    docs = make_edge_case_docs(spark)
    items = [*BENCHMARK_ITEMS[:2], *BENCHMARK_ITEMS[4:]]
    with own_steps(spark):
        clean_docs = drop_contaminated(
            docs, make_benchmark(spark, items), index_bytes=1
        )
        steps_dir = new_step_path(spark, "any").rpartition("/")[0]
        step_tables = [
            spark.read.parquet(f"{steps_dir}/{name}")
            for name in FileSystem(spark).names(steps_dir)
        ]
        assert {name for table in step_tables for name in table.columns} == {
            "digest",
            "hit_words",
            "item_ids",
            "hits",
        }
        assert len(step_tables) == 5 and clean_docs.columns == docs.columns
        assert_same_rows(
            clean_docs.select("doc_id"), [(1,), (2,), (3,), (None,), (-8,), (9,)]
        )


def test_drops_contaminated_rows_without_shuffle(spark):
    docs = make_edge_case_docs(spark)
    clean_docs = drop_contaminated(docs, make_benchmark(spark, BENCHMARK_ITEMS))
    assert clean_docs.columns == docs.columns and "Exchange" not in get_physical_plan(
        clean_docs
    )
    assert_same_rows(clean_docs.select("doc_id"), [(1,), (2,), (3,), (None,), (9,)])


def test_empty_tables(spark):
    assert drop_contaminated(
        make_edge_case_docs(spark), make_benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        mark_contamination(
            make_empty_docs(spark), make_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_sample_documents_match_duckdb(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(
                name, pq.read_table(Path(sample_dir) / f"{name}.parquet")
            )
        expected = connection.sql(BENCHMARK_OVERLAP).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, sample_dir), expected)
