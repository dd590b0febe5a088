import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tests.support import assert_same_rows, make_lines
from topicmill.functions.batches import pieces, windows
from topicmill.operators.coherence import with_coherence, with_shared_terms
from topicmill.operators.relational import create_local_df

FOOD = "soup salad soup bread"
HOTEL = "room bed pool bed"


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=6), min_size=1),
    st.integers(1, 20),
    st.integers(1, 20),
)
def test_rebatching_preserves_vectors_and_order(rows, chunk_size, window_size):
    list_array = pa.array(rows, pa.list_(pa.int32()))
    assert [
        row
        for batch, _ in windows(pieces(list_array, list_array, chunk_size), window_size)
        for row in batch.to_pylist()
    ] == rows


def test_coherence_edge_cases(spark):
    # "eati" and "jarr" hash to the same bucket.
    lines_df = make_lines(
        spark,
        ["all ever a b eati", "all ever a b", "all ever c  jarr", "ever all c eati"],
    )
    term_lists = [
        ["a", "b"],
        ["a", "c"],
        ["all", "ever"],
        ["eati", "jarr"],
        ["a", "eati"],
        ["", "jarr"],
        ["z", "z"],
        [],
    ]
    rows = [(index < 2, terms) for index, terms in enumerate(term_lists)]
    topics_df = create_local_df(spark, rows, "run boolean, terms array<string>")
    scored_df = with_shared_terms(with_coherence(topics_df, lines_df), "run").drop(
        "run"
    )
    assert_same_rows(
        scored_df,
        zip(
            term_lists,
            [1.0, -1.0, 0.0, -1.0, 0.0, 1.0, None, None],
            [1, 1, 0, 2, 1, 1, 0, 0],
        ),
    )
    assert with_coherence(topics_df, make_lines(spark, [])).filter(
        "coherence IS NULL"
    ).count() == len(term_lists)
