import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    compiled_tokenizer,
    make_empty_docs,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan, read_rows
from topicmill.llm.queries import token_counts
from topicmill.llm.tokenizer import CompiledTokenizer, count_tokens, get_tokenizer_path

FRAGMENTS = [
    *"'''stmdrvel  \n\t1!a",
    "the",
    "ing",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "é",
    "²",
    "😀",
    "<|endoftext|>",
]
TEXTS = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    | st.text(max_size=30)
    | st.none()
)


def assert_matches_reference(tokenizer, texts):
    expected = [reference_token_ids(text) for text in texts]
    ids, lengths = tokenizer.encode(pa.array(texts, pa.string()), 7)
    assert ids.tolist() == [token for tokens in expected for token in (*tokens, 7)]
    assert (
        (lengths - 1).tolist()
        == tokenizer.count(pa.array(texts, pa.string())).tolist()
        == [*map(len, expected)]
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_token_ids_match_reference_on_arbitrary_text(texts):
    assert_matches_reference(compiled_tokenizer(), texts)


def test_token_ids_match_reference_with_long_words_and_full_transition_table():
    long_word = generate_text(1, 2000).replace(" ", "").replace(".", "")
    texts = [
        "a" * 999,
        " " * 700 + "x",
        "=" * 513,
        long_word,
        generate_text(2, 500),
        "1234567890" * 99,
    ]
    assert_matches_reference(CompiledTokenizer(max_transitions=50), texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CompiledTokenizer(get_tokenizer_path("word_bpe_49k.json"))


def test_count_tokens_handles_edge_cases_and_empty_input(spark):
    counts_df = count_tokens(make_edge_case_docs(spark), compiled_tokenizer())
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)), "mine")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "_fields"), expected
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(make_empty_docs(spark), compiled_tokenizer()).collect() == []


def test_sample_documents_match_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], len(reference_token_ids(row["text"])))
        for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        token_counts(spark, sample_dir),
        [(doc_id, len(text.encode()), n, n > 512) for doc_id, text, n in rows],
    )
