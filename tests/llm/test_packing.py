import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    compiled_tokenizer,
    make_docs,
    make_empty_docs,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows
from topicmill.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack,
)
from topicmill.llm.queries import packed_pieces


def reference_best_fit(lengths, capacity):
    """Return the sorted sequence lengths produced by naive best-fit decreasing bin packing."""
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        candidates = [size for size in bin_sizes if size + length <= capacity]
        if candidates:
            bin_sizes[bin_sizes.index(max(candidates))] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def assert_best_fit(packed_rows, capacity):
    bin_sizes = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == bin_sizes[row["sequence_id"]]
        bin_sizes[row["sequence_id"]] += row["length"]
    assert sorted(bin_sizes) == list(range(len(bin_sizes)))
    assert sorted(bin_sizes.values()) == reference_best_fit(
        [row["length"] for row in packed_rows], capacity
    )


@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=90)
        )
    )
)
def test_packing_plan_matches_naive_best_fit(case):
    capacity, lengths = case
    packed_rows = []
    for step in best_fit_decreasing(Counter(lengths), capacity):
        assert step.first_rank == len(packed_rows) + 1
        for bin_index, slot in (divmod(i, step.each) for i in range(step.pieces)):
            offset = step.filled + slot * step.length
            packed_rows.append(
                {
                    "length": step.length,
                    "sequence_id": step.first_sequence + bin_index,
                    "offset": offset,
                }
            )
    assert [row["length"] for row in packed_rows] == sorted(lengths, reverse=True)
    assert_best_fit(packed_rows, capacity)


def test_packing_plan_size_is_bounded_for_large_corpus():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**12, 1024).tolist(), 1)
    )
    assert len(list(best_fit_decreasing(counts, 1024))) < 10_000


def test_pack_handles_edge_cases_and_empty_input(spark):
    packed_df = pack(
        split_into_pieces(make_edge_case_docs(spark), compiled_tokenizer(), 200, 2), 200
    )
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"),
        reference_pieces(EDGE_CASE_ROWS, 200),
    )
    assert_best_fit(packed_df.collect(), 200)
    empty_df = pack(
        split_into_pieces(make_empty_docs(spark), compiled_tokenizer(), 200, 2), 200
    )
    assert empty_df.collect() == assemble_sequences(empty_df).collect() == []


def test_pack_preserves_columns_with_conflicting_names(spark):
    names = [
        "_row",
        "rank",
        "descending",
        "first_rank",
        "pieces",
        "each",
        "filled",
        "_range",
        "_before",
        "parts",
    ]
    piece_cols = {"length": col("doc_id") + 1, "piece": lit(0), "ids": lit(b"")}
    packed_df = pack(
        with_conflicting_columns(make_docs(spark, "abcde")).withColumns(
            dict.fromkeys(names, lit("mine")) | piece_cols
        ),
        6,
    )
    assert_best_fit(packed_df.collect(), 6)
    assert_same_rows(packed_df.select(*names, "`dotted.name`"), [["mine"] * 11] * 5)
    assert_same_rows(
        assemble_sequences(packed_df).select("doc_ids"), [([4, 0],), ([3, 1],), ([2],)]
    )


def test_sequences_contain_their_pieces_regardless_of_partitioning(spark):
    docs = make_docs(spark, [generate_text(seed, 1 + seed % 7) for seed in range(60)])
    packed_df, repartitioned_df = (
        pack(split_into_pieces(df, compiled_tokenizer(), 16, 2), 16)
        for df in (docs, docs.repartition(5))
    )
    assert_same_rows(packed_df, repartitioned_df)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :][: 4 * row.length] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_pack_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 4"):
        pack(
            split_into_pieces(
                make_docs(spark, [generate_text(0, 9)]), compiled_tokenizer(), 99, 2
            ),
            4,
        )


def test_sample_documents_match_reference(spark, sample_dir):
    packed_rows = packed_pieces(spark, sample_dir).collect()
    pieces = reference_pieces(
        [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")],
        1024,
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece, zlib.crc32(ids)) for *piece, ids in pieces],
    )
    assert_best_fit(packed_rows, 1024)
