"""Helpers for building small document tables in tests. All texts are synthetic."""

import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from topicmill.llm.tokenizer import (
    DEFAULT_TOKENIZER,
    CompiledTokenizer,
    get_tokenizer_path,
)
from topicmill.operators.relational import create_local_df

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row _row key _key node rank first count size group component component_id n_shingles _salt _salts _fields "
    "_earlier _redacted ids piece start length sequence_id offset task n_bytes n_tokens n_words hit_words item_ids "
    "score lang_pred language draw spans symbols own training rare base_score kept clean_text word_chars host rule "
    "n_units form output _digest digest part mask words A payload date archive place original _hashed misfit"
).split()


def generate_text(seed, n_words):
    """Generate sentences of random words with one to four syllables each."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + "." * (i % 9 == 8 or i == n_words - 1) for i, word in enumerate(words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, generate_text(4, 40)),
    (4, generate_text(4, 40)),
    (5, generate_text(4, 40)),
    (None, generate_text(6, 30)),
    (7, "It's  ÜBER\u00a0naïve\n\n中文 😀 <|endoftext|>\x00 we'll"),
    (-8, generate_text(8, 30_000)),
    (9, "z" * 100_000),
    (2**62, "one"),
]


def make_docs(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs, or from texts that are assigned ids from 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_local_df(spark, pairs, "doc_id bigint, text string")


def with_conflicting_columns(df):
    extra_columns = {
        name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def make_edge_case_docs(spark):
    """Create documents with nulls, empty and very long texts, ties, duplicate rows and conflicting column names."""
    return with_conflicting_columns(make_docs(spark, EDGE_CASE_ROWS))


def make_empty_docs(spark):
    return with_conflicting_columns(make_docs(spark, []))


def run_duckdb_query(sql, data_dir, *tables):
    with duckdb.connect() as connection:
        for name in tables:
            connection.register(name, pq.read_table(Path(data_dir) / f"{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


@cache
def compiled_tokenizer():
    return CompiledTokenizer()


@cache
def _load_reference_tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))


def reference_token_ids(text):
    return _load_reference_tokenizer().encode(text or "", add_special_tokens=False).ids
