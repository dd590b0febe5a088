"""The Wu-Manber search for many byte strings at once, on arrays, for use inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from topicmill.functions.batches import reduce_rows
from topicmill.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    mix64,
    concat_ranges,
    iter_equal_runs,
)

# The search runs in many stretches of a text side by side, each this many bytes long.
_SEGMENT_LENGTH = 1024
# Whatever can multiply is worked off about this many values at a time.
_MAX_BATCH_SIZE = 1 << 18
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def iter_matching_indices(
    ascending: np.ndarray, wanted: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """In bounded runs, every position in ``wanted`` with each position in ``ascending`` that has its value."""
    firsts = ascending.searchsorted(wanted)
    counts = ascending.searchsorted(wanted, "right") - firsts
    for run in iter_equal_runs(lengths_to_offsets(counts)[:-1] // _MAX_BATCH_SIZE):
        yield np.repeat(np.arange(run.start, run.stop), counts[run]), concat_ranges(
            firsts[run], counts[run]
        )


class Strings(NamedTuple):
    """Non-empty byte strings as stretches of one buffer, in which they may overlap."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray

    def select(self, rows: np.ndarray) -> "Strings":
        return Strings(self.data, self.starts[rows], self.sizes[rows])

    def hashes(self) -> np.ndarray:
        hashes = np.zeros(len(self.sizes), np.uint64)
        for run, counts, blocks, left in self._blocks():
            hashes[run] = reduce_rows(
                np.add, mix64(blocks + left * _GOLDEN_RATIO), counts
            )
        return hashes

    def equals(self, other: "Strings") -> np.ndarray:
        """Whether each string has the very bytes of the one in the same row of ``other``."""
        is_equal = self.sizes == other.sizes
        shorter = np.minimum(self.sizes, other.sizes)
        sides = (side._replace(sizes=shorter)._blocks() for side in (self, other))
        for (run, counts, mine, _), (_, _, theirs, _) in zip(*sides):
            is_equal[run] &= reduce_rows(np.logical_and, mine == theirs, counts)
        return is_equal

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of strings, how many eight-byte blocks each has, these blocks, and the bytes left from each on."""
        blocks = sliding_uint64(self.data)
        counts = -(-self.sizes // 8)
        for run in iter_equal_runs(lengths_to_offsets(counts)[:-1] // _MAX_BATCH_SIZE):
            skipped = 8 * concat_ranges(0, own := counts[run])
            left = (np.repeat(self.sizes[run], own) - skipped).view(np.uint64)
            yield run, own, blocks[
                np.repeat(self.starts[run], own) + skipped
            ] << 64 - 8 * np.minimum(left, 8), left


class WuManber:
    """Finds every occurrence of many byte strings, overlapping ones included.

    A window as long as the shortest pattern slides over the text. The block at its end looks up how far
    it may jump. Where it may not, the hash of that block and of the window's first selects a bucket.
    Patterns with a common stem share one, so a bucket lists only their sizes. The hash of the text at
    each size picks the pattern to compare it with, which makes a crowded bucket as cheap as any other.
    """

    def __init__(self, patterns: Strings):
        self._window = min(int(patterns.sizes.min()), 64)
        self._block = min((self._window + 1) // 2, 8)
        self._last = self._window - self._block
        self._bits = min((len(patterns.sizes) * self._window).bit_length() + 4, 24)

        blocks = sliding_uint64(patterns.data)
        self._shifts = np.full(1 << self._bits, self._last + 1, np.uint8)
        for offset in range(self._last + 1):
            self._shifts[self._hash(blocks[patterns.starts + offset])] = (
                self._last - offset
            )

        entries = np.vstack([patterns.sizes, self._bucket(blocks, patterns.starts)])
        entries = entries[:, np.lexsort(entries)]
        self._sizes, self._buckets = np.ascontiguousarray(
            entries[:, np.diff(entries, prepend=-1).any(0)]
        )
        self._order = np.argsort(hashes := patterns.hashes())
        self._hashes = hashes[self._order]
        self._patterns = patterns
        last_bytes = np.frombuffer(patterns.data, np.uint8)[
            patterns.starts + patterns.sizes - 1
        ]
        self._can_end = np.bincount(last_bytes, minlength=256) > 0

    def search(self, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """In bounded runs and no particular order, the start of each occurrence and the number of its pattern."""
        blocks = sliding_uint64(data)
        symbols = np.frombuffer(data, np.uint8)
        stops = self._stops(blocks, len(data) - self._window + 1)
        for rows, entries in iter_matching_indices(
            self._buckets, self._bucket(blocks, stops)
        ):
            seen = Strings(data, stops[rows], self._sizes[entries])
            ends = seen.starts + seen.sizes
            seen = seen.select(
                (ends <= len(data)) & self._can_end[symbols.take(ends - 1, mode="clip")]
            )
            for candidates, places in iter_matching_indices(
                self._hashes, seen.hashes()
            ):
                confirmed = seen.select(candidates).equals(
                    self._patterns.select(numbers := self._order[places])
                )
                yield seen.starts[candidates[confirmed]], numbers[confirmed]

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return (
            (blocks & (1 << 8 * self._block) - 1) * _GOLDEN_RATIO >> 64 - self._bits
        ).view(np.int64)

    def _bucket(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._hash(blocks[starts + self._last]) << self._bits | self._hash(
            blocks[starts]
        )

    def _stops(self, blocks: np.ndarray, end: int) -> np.ndarray:
        """The places before ``end`` that the shift table can't rule out."""
        starts = np.arange(0, end, _SEGMENT_LENGTH)
        limits = np.minimum(starts + _SEGMENT_LENGTH, end)
        stops = [starts[:0]]
        while len(starts):
            shifts = self._shifts[self._hash(blocks[starts + self._last])]
            stops.append(starts[shifts == 0])
            starts += np.maximum(shifts, 1)
            starts, limits = starts[starts < limits], limits[starts < limits]
        return np.concatenate(stops)
