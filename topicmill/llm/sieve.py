"""Count duplicate tokens in data where the vast majority of tokens are unique.

Shuffling one row per (token, holder) pair would move several times the size of the corpus, so pairs are
packed into binary payloads. These are routed through a butterfly network: every level has the same number of
groups, and each group partitions its token range across a bounded number of groups in the next level. This
keeps payloads large and groups small, regardless of corpus size.

When duplicates of a token are found, their pairs bypass the remaining levels and one marker is forwarded instead.
A group thus receives a token at most once per sender, however frequent it is. Tokens that are still unique after
the last level are dropped. Bypassed pairs are converted to rows, and a regular aggregation sums their counts.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from topicmill.functions.batches import to_list_array
from topicmill.llm.arrays import strings_to_buffer, mix64, buffer_to_strings
from topicmill.llm.execution import map_batches, map_groups, salted_join, materialize

# Maximum number of groups a sender writes to. At this fan-out, two levels support 67 million groups.
MAX_FAN_OUT = 8192

_PAYLOAD_SCHEMA = "group bigint, parcel binary"
# Token range of a last-level group, large enough that few of its roughly one million tokens collide.
_GROUP_RANGE = 1 << 32
# Sentinel that replaces the holders of a token's bypassed pairs. Real holder IDs are 1-based in payloads.
_MARKER = 0


class Pairs(NamedTuple):
    """Parallel arrays of tokens and their holders (the IDs of the records that contain them)."""

    tokens: np.ndarray
    holders: np.ndarray

    def take(self, indices: np.ndarray) -> "Pairs":
        return Pairs(self.tokens.take(indices), self.holders.take(indices))


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _split_pairs(pairs: Pairs) -> tuple[Pairs, Pairs]:
    """Return the bypassed pairs (duplicates and metadata) and the pairs to forward, both sorted by token."""
    pairs = pairs.take(np.argsort(pairs.tokens))
    offsets = _run_offsets(pairs.tokens)
    distinct = pairs.take(offsets[:-1])
    counts = np.diff(offsets)
    is_bypassed = (counts > 1) | (distinct.tokens < 0)
    distinct.holders[is_bypassed] = _MARKER
    bypass_indices = np.flatnonzero(
        np.repeat(is_bypassed, counts) & (pairs.holders != _MARKER)
    )
    return pairs.take(bypass_indices), Pairs(
        *(column[distinct.tokens.searchsorted(0) :] for column in distinct)
    )


@dataclass(frozen=True)
class Sieve:
    """A butterfly network with ``levels`` levels of ``fan_out ** levels`` groups each.

    ``holder_bits`` is the bitwise OR of ``holder + 1`` over all holders; payloads omit the bytes where it is zero.
    A group ID combines a token range index with a lane index that distinguishes groups sharing that range.
    Payloads of bypassed pairs have negative group IDs and pass through the remaining levels without being unpacked.
    """

    levels: int
    fan_out: int
    holder_bits: int

    @classmethod
    def of(cls, min_groups: int, holder_bits: int) -> "Sieve":
        """Create the network with the fewest levels that has at least ``min_groups`` groups per level."""
        levels = next(
            depth for depth in itertools.count(1) if MAX_FAN_OUT**depth >= min_groups
        )
        return cls(
            levels, min(math.ceil(min_groups ** (1 / levels)), MAX_FAN_OUT), holder_bits
        )

    def tokens_of(self, hashes: np.ndarray) -> np.ndarray:
        """Reduce unsigned 64-bit hashes to the network's token range."""
        return (hashes % self._range(0)).view(np.int64)

    def repeated(
        self,
        df: DataFrame,
        extract_pairs: Callable[[Iterator[pa.RecordBatch]], Iterable[Pairs]],
    ) -> DataFrame:
        """Return each ``token`` that occurs more than once, with its exact ``count`` and its ``holders``.

        ``extract_pairs`` converts a task's batches into size-bounded chunks of pairs and must be deterministic.
        The holders of a frequent token are spread over many rows. A negative token carries metadata for its
        holder: it is always returned, with a count of 0.
        """

        def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            return (
                self.send(pairs)
                for pairs in extract_pairs(batches)
                if len(pairs.tokens)
            )

        payloads_df = map_batches(df, emit_payloads, _PAYLOAD_SCHEMA)
        for level in range(1, self.levels):
            payloads_df = map_groups(
                payloads_df, "group", partial(self.relay, level), _PAYLOAD_SCHEMA
            )
        repeats_df = map_groups(
            payloads_df,
            "group",
            self.finish,
            "token bigint, holders array<bigint>, count bigint",
        )
        repeats_df = materialize(repeats_df, "repeats")
        uncounted_df = repeats_df.filter("count IS NULL").drop("count")
        counts_df = materialize(
            uncounted_df.groupBy("token").agg(F.sum(size("holders")).alias("count")),
            "counts",
        )
        # Disable broadcast: the counts are far smaller on disk than as a hash table, which would mislead Spark.
        joined_df = salted_join(
            uncounted_df, counts_df, "token", counts=counts_df, may_broadcast=False
        )
        return repeats_df.filter("count IS NOT NULL").unionByName(joined_df)

    def send(self, pairs: Pairs) -> tuple[np.ndarray, pa.Array]:
        """Partition a chunk across the first level, returning the target group IDs and a payload for each."""
        sender = int(mix64(pairs.holders[:1].astype(np.uint64))[0] >> 2)
        return self._forward(1, sender, Pairs(pairs.tokens, pairs.holders + 1))

    def relay(self, level: int, payloads: pa.Table) -> tuple:
        """Route one group's payloads to the next level, returning the target group IDs and a payload for each."""
        if (group_id := payloads["group"][0].as_py()) < 0:
            return (
                payloads["group"].combine_chunks(),
                payloads["parcel"].combine_chunks(),
            )
        return self._forward(level + 1, group_id, self._unpack(level, payloads))

    def finish(self, payloads: pa.Table) -> tuple:
        """Build the output rows of a last-level group. The count is null for tokens that may have rows elsewhere."""
        pairs = self._unpack(self.levels, payloads)
        is_bypassed = payloads["group"][0].as_py() < 0
        marked_tokens = pairs.tokens[pairs.holders == _MARKER]
        pairs = pairs if is_bypassed else _split_pairs(pairs)[0]
        offsets = _run_offsets(pairs.tokens)
        tokens = pairs.tokens[offsets[:-1]]
        counts = np.diff(offsets)
        is_partial = tokens >= 0 if is_bypassed else np.isin(tokens, marked_tokens)
        return (
            tokens,
            to_list_array(pairs.holders - 1, counts),
            pa.array(counts * (tokens >= 0), mask=is_partial),
        )

    def _lanes(self, level: int) -> int:
        return self.fan_out ** (self.levels - level)

    def _range(self, level: int) -> int:
        return _GROUP_RANGE * self._lanes(level)

    def _used_bytes(self, token_range: int) -> np.ndarray:
        """Return the indices of the bytes that can be nonzero in a 16-byte pair."""
        bit_masks = np.array(
            [(1 << (token_range - 1).bit_length()) - 1, self.holder_bits], np.uint64
        )
        return np.flatnonzero(bit_masks.view(np.uint8))

    def _pack(
        self, pairs: Pairs, offsets: np.ndarray, token_range: int = 1 << 64
    ) -> pa.Array:
        used_bytes = self._used_bytes(token_range)
        return buffer_to_strings(
            np.column_stack(pairs).view(np.uint8).take(used_bytes, 1).ravel(),
            len(used_bytes) * offsets,
        )

    def _unpack(self, level: int, payloads: pa.Table) -> Pairs:
        group_id = payloads["group"][0].as_py()
        used_bytes = self._used_bytes(1 << 64 if group_id < 0 else self._range(level))
        packed = np.frombuffer(
            strings_to_buffer(payloads["parcel"].combine_chunks())[0], np.uint8
        ).reshape(-1, len(used_bytes))
        unpacked = np.zeros((len(packed), 16), np.uint8)
        unpacked[:, used_bytes] = packed
        relative_tokens, holders = unpacked.view(np.int64).T
        return Pairs(
            relative_tokens
            + max(group_id, 0) // self._lanes(level) * self._range(level),
            holders.copy(),
        )

    def _forward(
        self, level: int, sender: int, pairs: Pairs
    ) -> tuple[np.ndarray, pa.Array]:
        (bypassed, forwarded), lanes = _split_pairs(pairs), self._lanes(level)
        range_ids, relative_tokens = np.divmod(forwarded.tokens, self._range(level))
        offsets = _run_offsets(range_ids)
        bypass_offsets = np.unique([0, len(bypassed.tokens)])
        group_ids = np.append(
            range_ids[offsets[:-1]] * lanes + sender % lanes,
            np.full(len(bypass_offsets) - 1, -1 - sender),
        )
        payloads = self._pack(
            Pairs(relative_tokens, forwarded.holders), offsets, self._range(level)
        ), self._pack(bypassed, bypass_offsets)
        return group_ids, pa.concat_arrays(payloads)
