"""Best-fit decreasing bin packing of tokenized documents into fixed-capacity sequences.

Pieces of equal length are interchangeable, so the packing depends only on the length histogram. Spark
computes the histogram and ranks the pieces by descending length; a segment tree turns the histogram into
a plan whose size depends only on the capacity; and a broadcast join applies the plan. The result matches
a single pass over the whole corpus, with no space wasted at partition boundaries.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from topicmill.llm.arrays import lengths_to_offsets, concat_ranges, buffer_to_strings
from topicmill.llm.execution import (
    map_batches,
    share,
    materialize,
    iter_text_slices,
    unique_column_name,
)
from topicmill.llm.tokenizer import CompiledTokenizer
from topicmill.operators.relational import with_global_row_number, create_local_df


class Placement(NamedTuple):
    """Assignment of equal-length pieces to consecutive sequences.

    Covers ``pieces`` ranks starting at ``first_rank``. Starting at ``first_sequence``, every sequence
    receives ``each`` pieces, beginning at token offset ``filled``.
    """

    length: int
    first_rank: int
    pieces: int
    each: int
    first_sequence: int
    filled: int


class OpenSequences:
    """Ranges of sequence ids keyed by free space, indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, ids: range) -> None:
        if free_space and ids:
            self._runs[free_space].append(ids)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop an id range with the least free space that fits ``length``, in O(log capacity) time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        ids = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, ids

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for ``counts[length]`` pieces of each length, ranked from 1 by descending length.

    A sequence that has just received a piece remains the best fit for that length until it runs out of space.
    Each length adds at most three sequence ranges, which bounds the plan size regardless of the counts.
    """
    sequences = OpenSequences(capacity)
    next_id = 0
    rank = 1
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            new_ids = range(next_id, next_id - (-remaining // (capacity // length)))
            free_space, ids = sequences.take_tightest(length) or (capacity, new_ids)
            per_seq = min(free_space // length, remaining)
            num_seqs = min(len(ids), remaining // per_seq)
            yield Placement(
                length,
                rank,
                num_seqs * per_seq,
                per_seq,
                ids.start,
                capacity - free_space,
            )
            sequences.add(free_space, ids[num_seqs:])
            sequences.add(free_space - per_seq * length, ids[:num_seqs])
            next_id = max(next_id, ids.stop)
            rank = rank + num_seqs * per_seq
            remaining = remaining - num_seqs * per_seq


def split_into_pieces(
    docs: DataFrame, tokenizer: CompiledTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it is longer than ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, ``length`` and ``ids`` as
    little-endian uint32. Only a document's first piece can be shorter than the capacity. Null or empty
    text yields just the end id, duplicate rows are split independently, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in iter_text_slices(batches):
            ids, doc_lengths = shared_tokenizer.value.encode(batch["text"], end_id)
            piece_counts = -(-doc_lengths // capacity)
            rows = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            payload = buffer_to_strings(
                ids.astype("<u4"), 4 * lengths_to_offsets(lengths)
            )
            yield batch["doc_id"].take(
                rows
            ), piece_indices, ends - lengths, lengths, payload

    texts = docs.select("doc_id", col("text").cast("string"))
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``split_into_pieces`` a dense, zero-based ``sequence_id`` and an ``offset`` within it.

    Length ties are broken by ``doc_id`` and ``piece``, so the result is independent of partitioning.
    Duplicate rows are placed separately, other columns are preserved, and empty input gives empty output.
    """
    key = unique_column_name("row", pieces)
    df = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            key, monotonically_increasing_id()
        ),
        "pieces",
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces don't have a length from 1 to {capacity}"
        )
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_local_df(
        pieces.sparkSession, best_fit_decreasing(counts, capacity), schema
    )

    sort_keys = df.select(
        key, "length", (-col("length")).alias("descending"), "doc_id", "piece"
    )
    ranked = with_global_row_number(
        sort_keys, ["descending", "doc_id", "piece", key], "rank"
    ).join(broadcast(plan), "length")
    assignments = ranked.filter(
        "rank - first_rank BETWEEN 0 AND pieces - 1"
    ).selectExpr(
        key,
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "filled + (rank - first_rank) % each * length AS offset",
    )
    return df.join(assignments, key).drop(key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ``doc_ids`` and ``offsets`` where attention resets.

    All pieces are included, even duplicates and those with a null id. No sequence exceeds the packing
    capacity. Other columns are ignored, and empty input gives empty output.
    """
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
