"""Word shingling and prefix filtering, with shingles ordered by ascending corpus frequency.

Under any global ordering, two sets can only be similar if their prefixes share a shingle. Putting the rarest
shingles first keeps lines and passages common to many documents out of the prefixes, and most prefixes
contain only shingles that are unique to their text.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, collect_list, struct

from topicmill.llm.arrays import (
    lengths_to_offsets,
    strings_to_buffer,
    sliding_uint64,
    mix64,
    concat_ranges,
    split_words,
)
from topicmill.llm.execution import get_shuffle_partitions, iter_text_slices
from topicmill.llm.sieve import Pairs, Sieve

# Shingles are counted in buckets, each sized for the shingles of about this many bytes of text.
_TEXT_BYTES_PER_BUCKET = 4 << 20


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = strings_to_buffer(words)
    blocks = sliding_uint64(data)
    starts = offsets[:-1]
    lengths = np.diff(offsets)

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        bytes_left = bytes_left.view(np.uint64)
        return mix64(
            (blocks[positions] << 64 - 8 * np.minimum(bytes_left, 8))
            + bytes_left * 0x9E3779B97F4A7C15
        )

    hashes = hash_blocks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_indices] - 1) // 8
    word_indices = np.repeat(long_indices, extra_blocks)
    block_offsets = 8 * concat_ranges(1, extra_blocks)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        ),
    )
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
    words, word_counts = split_words(texts)
    # Zero-pad each text, so that a text shorter than the shingle width becomes a single shingle.
    starts = lengths_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    window_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[concat_ranges(starts[:-1], word_counts)] = _hash_words(words)
    for step in range(width):
        window_hashes ^= window_hashes >> 29
        window_hashes *= 0xD6E8FEB86659FD93
        window_hashes += padded_hashes[step : step + len(window_hashes)]
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = mix64(window_hashes.take(concat_ranges(starts[:-1], counts)))
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_new = np.append(hashes != np.roll(hashes, 1), True)
    is_new[offsets] = True
    return hashes[is_new[:-1]], np.diff(np.flatnonzero(is_new).searchsorted(offsets))


def shared_prefixes(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return the shingle set ``size`` and the shared ``prefix`` shingles of each ``node`` whose ``text`` has words.

    Shingles unique to a node sort first and cannot match, so ``prefix`` is only the tail of the full prefix. It
    contains tokens, which are truncated hashes: a rare collision adds a candidate pair but never drops one.

    ``texts`` must be a materialized table that also has the ``bytes`` of each text. ``Sieve`` counts all its
    shingles, and only repeated ones are grouped by node. Each node's set size is passed as a negative metadata token.
    """
    text_bytes, node_bits = (
        texts.agg(F.sum("bytes"), bit_or(col("node") + 1)).fillna(0).first()
    )
    num_buckets = max(
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET),
        get_shuffle_partitions(texts.sparkSession),
    )
    sieve, (numerator, denominator) = (
        Sieve.of(num_buckets, node_bits),
        threshold.as_integer_ratio(),
    )

    def iter_token_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Pairs]:
        for batch in iter_text_slices(batches):
            (hashes, sizes), nodes = (
                shingle_sets(batch["text"], width),
                batch["node"].to_numpy(),
            )
            tokens = np.append(sieve.tokens_of(hashes), -sizes[sizes > 0])
            yield Pairs(tokens, np.append(np.repeat(nodes, sizes), nodes[sizes > 0]))

    tokens_df = sieve.repeated(
        texts.select("node", "text"), iter_token_pairs
    ).selectExpr("explode(holders) AS node", "count", "token")
    # A node's shingles are spread across tasks, so map-side aggregation would have nothing to combine.
    by_node = tokens_df.repartition("node").groupBy("node")
    sets_df = by_node.agg(
        (-F.min("token")).alias("size"),
        collect_list(struct("count", "token")).alias("entries"),
    )
    # The prefix is all but the last ceil(threshold * size) - 1 shingles. The metadata token sorts first.
    length_expr = f"int(size(entries) - (size * {numerator} + {denominator - 1}) DIV {denominator})"
    prefix_expr = f"if({length_expr} > 0, slice(sort_array(entries).token, 2, {length_expr}), array())"
    return sets_df.selectExpr("node", "size", f"{prefix_expr} AS prefix")
