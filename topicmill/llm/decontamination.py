"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search.

Texts and benchmark items are normalized to words delimited by single spaces, so matching a word n-gram is
equivalent to matching its bytes. The corpus is scanned in place and never materialized.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from topicmill.functions.batches import to_list_array
from topicmill.llm.arrays import to_delimited_buffer, concat_ranges
from topicmill.llm.execution import (
    annotate,
    broadcast_or_salted_join,
    share,
    materialize,
    unique_column_name,
)
from topicmill.llm.wu_manber import Strings, WuManber, iter_matching_indices
from topicmill.operators.relational import with_running_offsets

INDEX_BYTES = 8 << 20

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_HIT_COLUMNS = ("hit_words", "item_ids")


class Words(NamedTuple):
    """Concatenated normalized texts, the byte offsets of their ``spaces``, and each text's ``bounds`` in ``spaces``."""

    data: bytes
    spaces: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        values = np.frombuffer(
            to_delimited_buffer(texts, b" ", b" \xff")[0].translate(
                _NORMALIZATION_TABLE
            ),
            np.uint8,
        )
        is_non_space = values != 32
        values = values[is_non_space | np.roll(is_non_space, 1)]
        spaces = np.flatnonzero(values == 32)
        return cls(
            values.tobytes(),
            spaces,
            np.append(0, np.searchsorted(spaces, np.flatnonzero(values == 255))),
        )

    def windows(self, width: int) -> tuple[Strings, np.ndarray]:
        """Return all n-grams of ``width`` words and their text indices. A shorter non-empty text is one n-gram."""
        word_counts = np.diff(self.bounds) - 1
        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        rows = np.repeat(np.arange(len(word_counts)), counts)
        first_words = concat_ranges(self.bounds[:-1], counts)
        starts = self.spaces[first_words]
        ends = self.spaces[first_words + np.minimum(word_counts, width)[rows]] + 1
        return Strings(self.data, starts, ends - starts), rows


class BenchmarkIndex:
    """An inverted index from distinct word n-grams to the benchmark items that contain them."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        windows, rows = Words.of(texts).windows(window_words)
        windows = windows.select(order := np.argsort(hashes := windows.hashes()))
        is_new = np.ones(len(order), bool)
        same_hash = np.flatnonzero(np.diff(hashes[order]) == 0)
        is_new[same_hash + 1] = ~windows.select(same_hash + 1).equals(
            windows.select(same_hash)
        )

        encoded_ids = item_ids.dictionary_encode()
        self._item_ids = encoded_ids.dictionary
        self._windows = windows.select(is_new)
        self._held = np.cumsum(is_new) - 1
        self._holders = encoded_ids.indices.to_numpy()[rows[order]]
        # The shortest pattern caps the shift distance, so the few short patterns get separate tables.
        size_classes = np.log2(np.minimum(self._windows.sizes, 32)).astype(int)
        groups = (
            np.flatnonzero(size_classes == size_class)
            for size_class in np.unique(size_classes)
        )
        self._matchers = [
            (window_ids, WuManber(self._windows.select(window_ids)))
            for window_ids in groups
        ]

    def scan(self, texts: pa.Array) -> tuple:
        """Return each text's word count, matched word positions and matched item IDs."""
        words = Words.of(texts)
        coverage_deltas = np.zeros(len(words.spaces), np.int64)
        match_keys = [np.empty(0, np.int64)]
        for starts, window_ids in self._occurrences(words.data):
            np.add.at(
                coverage_deltas, first_words := words.spaces.searchsorted(starts), 1
            )
            np.add.at(
                coverage_deltas,
                words.spaces.searchsorted(starts + self._windows.sizes[window_ids] - 1),
                -1,
            )
            rows = words.bounds.searchsorted(first_words, "right") - 1
            rows, window_ids = np.divmod(np.unique(rows << 32 | window_ids), 1 << 32)
            pairs = iter_matching_indices(self._held, window_ids)
            match_keys += (
                np.unique(rows[matches] << 32 | self._holders[postings])
                for matches, postings in pairs
            )
        hits = np.flatnonzero(np.cumsum(coverage_deltas))
        counts, (rows, items) = np.diff(hits.searchsorted(words.bounds)), np.divmod(
            np.unique(np.hstack(match_keys)), 1 << 32
        )
        return (
            np.diff(words.bounds) - 1,
            to_list_array(hits - np.repeat(words.bounds[:-1], counts), counts),
            to_list_array(
                self._item_ids.take(items), np.bincount(rows, minlength=len(texts))
            ),
        )

    def _occurrences(self, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for window_ids, matcher in self._matchers:
            yield from (
                (starts, window_ids[matches])
                for starts, matches in matcher.search(data)
            )


def _broadcast_index(
    items_df: DataFrame, shard_id: int, window_words: int
) -> Broadcast:
    table = (
        items_df.filter(col("share") == shard_id).select("item_id", "wording").toArrow()
    )
    item_ids, texts = (column.combine_chunks() for column in table.columns)
    return share(items_df.sparkSession, BenchmarkIndex(item_ids, texts, window_words))


def _scan_docs(docs: DataFrame, index: Broadcast) -> DataFrame:
    schema = "n_words bigint, hit_words array<int>, item_ids array<string>"
    return annotate(docs, lambda texts: index.value.scan(texts), schema)


def _text_digest() -> Column:
    return unhex(sha2(coalesce(col("text").cast("string"), lit("")), 256))


def _hits_by_digest(docs: DataFrame, indexes: Iterator[Broadcast]) -> DataFrame:
    """Return the ``digest`` of each distinct matching text, with its ``hits`` merged across all indexes."""
    shard_hits = []
    for index in indexes:
        hits_df = _scan_docs(docs.select("text"), index).filter(size("hit_words") > 0)
        shard_hits.append(
            materialize(
                hits_df.select(
                    _text_digest().alias("digest"), *_HIT_COLUMNS
                ).dropDuplicates(["digest"]),
                "hits",
            )
        )
        index.destroy()
    merged_hits = struct(
        *(
            array_distinct(flatten(collect_list(name))).alias(name)
            for name in _HIT_COLUMNS
        )
    )
    return materialize(
        reduce(DataFrame.union, shard_hits)
        .groupBy("digest")
        .agg(merged_hits.alias("hits")),
        "hits",
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted zero-based positions) and the sorted ``item_ids`` of matching items.

    Words are runs of digits, letters (A-Z lowercased) and non-ASCII characters. A word is a hit if it is part
    of a match of ``window_words`` consecutive words of an item, or of an entire shorter item.
    Null and empty texts in either input have no words, and long texts are searched without truncation. Duplicate
    documents are each annotated. Item IDs are deduplicated, and a null ID is treated as "".
    An empty benchmark produces no hits, and an empty ``docs`` produces an empty result.

    Items are broadcast in shards of ``index_bytes`` of text, each using about 18 times that much memory per worker.
    A larger benchmark requires one pass over the documents per shard and gives the same result. Each extra pass
    keeps only the digests and hits of matching texts, and a single join merges them back into the documents.
    """
    if min(window_words, index_bytes) < 1:
        raise ValueError("window_words and index_bytes must be at least 1")
    items_df = benchmark.selectExpr(
        "nvl(string(item_id), '') AS item_id", "string(text) AS wording"
    )
    items_df = (
        items_df.filter("wording != ''")
        .distinct()
        .withColumn("size", octet_length("wording"))
    )
    items_df = with_running_offsets(items_df, ["item_id", "wording"], "size")
    items_df = items_df.withColumn("share", expr(f"offset DIV {index_bytes}"))
    extra_shards = sorted(
        shard_id
        for (shard_id,) in items_df.select("share")
        .filter("share > 0")
        .distinct()
        .collect()
    )

    digest_col = unique_column_name("digest", docs)
    prior_hits_col = unique_column_name("earlier", docs)
    hits = {name: col(name) for name in _HIT_COLUMNS}
    if extra_shards:
        hits_df = _hits_by_digest(
            docs,
            (
                _broadcast_index(items_df, shard_id, window_words)
                for shard_id in extra_shards
            ),
        )
        docs = broadcast_or_salted_join(
            docs.withColumn(digest_col, _text_digest()),
            hits_df.toDF(digest_col, prior_hits_col),
            digest_col,
        )
        hits = {
            name: coalesce(array_union(name, f"{prior_hits_col}.{name}"), name)
            for name in _HIT_COLUMNS
        }
    marked_df = _scan_docs(docs, _broadcast_index(items_df, 0, window_words))
    return marked_df.withColumns(
        {name: sort_array(values) for name, values in hits.items()}
    ).drop(digest_col, prior_hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the rows in which ``mark_contamination`` finds no hits, with their columns unchanged."""
    marked_df = mark_contamination(
        docs.select("text", struct("*").alias("row")),
        benchmark,
        window_words,
        index_bytes,
    )
    return marked_df.filter(size("hit_words") == 0).select("row.*")
