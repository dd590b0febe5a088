"""Forward-backward algorithm over all segmentations of words into subword pieces.

The computation is vectorized across words, one byte offset at a time. In scripts without spaces a word can
be a whole paragraph, so words are split into blocks, which are vectorized too. A piece belongs to the block
where it starts and may extend into the next. Each non-final block (a "joint") therefore has a transfer
matrix from its entry offsets to those of the next block. Multiplying these matrices, with rescaling at
every block boundary, gives the exact marginal probability of a word of any length.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from topicmill.llm.arrays import (
    lengths_to_offsets,
    to_delimited_buffer,
    concat_ranges,
    iter_equal_runs,
)

# Target number of cells (positions times languages) per pass.
LATTICE_CELLS = 1 << 20
# Probabilities within a block don't underflow a double as long as every byte's probability is at least about 1e-8.
_BLOCK_BYTES = 36

# A batch of lattice edges: start cells, end cells and piece ids.
_Step = tuple[np.ndarray, np.ndarray, np.ndarray]


class PieceTrie:
    """Byte-level trie of a vocabulary. Every byte that UTF-8 uses is a piece, so any text can be segmented."""

    def __init__(self, pieces: list[bytes]):
        single_bytes = (bytes([byte]) for byte in range(255))
        self.pieces = sorted(
            {piece for piece in pieces if piece and 255 not in piece}.union(
                single_bytes
            )
        )
        prefixes = sorted(
            {piece[:size] for piece in self.pieces for size in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._branches = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def load(cls, path: str) -> "PieceTrie":
        """Load a rank file in which each line starts with a Base64-encoded piece."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
            ]
        )

    def occurrences(
        self, data: bytes, stages: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield ``(stage, size, starts, piece_ids)`` for all piece matches in 0xFF-terminated words.

        ``stages`` gives the stage of the forward pass at which each byte position is processed.
        """
        symbols = np.frombuffer(data, np.uint8)
        starts = np.argsort(stages, kind="stable")
        nodes, size = np.zeros(len(data), np.int64), 0
        while len(starts):
            nodes = (
                self._branches.get_indexer(nodes << 8 | symbols.take(starts + size)) + 1
            )
            active, size = np.flatnonzero(nodes > 0), size + 1
            starts = starts.take(active)
            nodes = nodes.take(active)
            matches = np.flatnonzero((piece_ids := self._piece_at.take(nodes)) >= 0)
            match_starts = starts.take(matches)
            piece_ids = piece_ids.take(matches)
            for run in iter_equal_runs(stages.take(match_starts)):
                yield int(stages[match_starts[run.start]]), size, match_starts[
                    run
                ], piece_ids[run]


def _advance(
    forward: np.ndarray, steps: list[_Step], probabilities: np.ndarray
) -> np.ndarray:
    for sources, targets, piece_ids in steps:
        forward[targets] = forward.take(targets, 0) + forward.take(
            sources, 0
        ) * probabilities.take(piece_ids, 0)
    return forward


class Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, bounds = to_delimited_buffer(words, b" ", b"\xff")
        block_counts = -(-(np.diff(bounds) - 1) // _BLOCK_BYTES)
        word_ids = np.repeat(np.arange(len(words)), block_counts)
        block_indices = concat_ranges(0, block_counts)
        sizes = np.diff(
            bounds[word_ids] + _BLOCK_BYTES * block_indices, append=len(data)
        )
        is_joint = block_indices < block_counts[word_ids] - 1

        # Process the offsets of non-final blocks first, then those of each word's final block.
        stages = concat_ranges(np.where(is_joint, 0, _BLOCK_BYTES), sizes).astype(
            np.uint8
        )
        matches = sorted(trie.occurrences(data, stages), key=lambda step: step[:2])
        joint_ends = [
            stage + size for stage, size, _, _ in matches if stage < _BLOCK_BYTES
        ]
        num_entries = max(joint_ends, default=_BLOCK_BYTES) - _BLOCK_BYTES + 1

        block_offsets = lengths_to_offsets(
            np.where(block_counts[word_ids] > 1, _BLOCK_BYTES + num_entries, sizes)
        )
        cells = concat_ranges(block_offsets[:-1], sizes)
        steps = [
            (sources := cells.take(starts), sources + size, piece_ids)
            for _, size, starts, piece_ids in matches
        ]
        self._joint_steps = steps[: len(joint_ends)]
        self._last_steps = steps[len(joint_ends) :]
        self._cells = block_offsets[-1]
        self._word_starts = cells[bounds[:-1]]
        self._word_ends = cells[bounds[1:] - 1]

        joints = np.flatnonzero(is_joint)[
            np.argsort(block_indices[is_joint], kind="stable")
        ]
        self._owners = word_ids[joints]
        self._levels = list(iter_equal_runs(block_indices[joints]))
        self._entries = block_offsets[joints, None] + np.arange(num_entries)
        self._exits, self._next_entries = (
            self._entries + _BLOCK_BYTES,
            self._entries + _BLOCK_BYTES + num_entries,
        )

    def _ones_at(self, cells: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._cells, *probabilities.shape[1:]))
        forward[cells] = 1
        return forward

    def _transfers(self, probabilities: np.ndarray) -> np.ndarray:
        """Compute the transfer matrices: total path probabilities indexed by joint, entry and exit."""
        num_joints, num_entries = self._entries.shape
        transfers = np.empty(
            (num_joints, num_entries, num_entries, *probabilities.shape[1:])
        )
        for entry, cells in enumerate(self._entries.T):
            forward = _advance(
                self._ones_at(cells, probabilities), self._joint_steps, probabilities
            )
            transfers[:, entry] = forward[self._exits]
        return transfers

    def _forward(self, probabilities: np.ndarray, transfers: np.ndarray) -> np.ndarray:
        """Compute the forward probability at every position, normalizing the mass entering each block to 1."""
        forward = self._ones_at(self._word_starts, probabilities)
        for level in self._levels:
            exit_probs = np.einsum(
                "je...,jex...->jx...", forward[self._entries[level]], transfers[level]
            )
            forward[self._next_entries[level]] = exit_probs / exit_probs.sum(
                1, keepdims=True
            )
        return _advance(forward, self._joint_steps + self._last_steps, probabilities)

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return (word, language) log-likelihoods, given a (piece, language) probability matrix.

        If a very long word makes the lattice too large, the languages are processed in batches.
        """
        n_langs, columns = probabilities.shape[1], []
        for batch in np.array_split(
            probabilities,
            np.clip(self._cells * n_langs // LATTICE_CELLS, 1, n_langs),
            1,
        ):
            forward = self._forward(
                batch := np.ascontiguousarray(batch), self._transfers(batch)
            )
            columns.append(np.log(forward[self._word_ends]))
            np.add.at(columns[-1], self._owners, np.log(forward[self._exits].sum(1)))
        return np.hstack(columns)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count for one language, weighting segmentations by their posterior."""
        transfers = self._transfers(probabilities)
        forward = self._forward(probabilities, transfers)
        backward = np.zeros_like(forward)
        counts = np.zeros_like(probabilities)

        def propagate_backward(steps: list[_Step]) -> None:
            for sources, targets, piece_ids in reversed(steps):
                suffix_probs = probabilities[piece_ids] * backward[targets]
                backward[sources] += suffix_probs
                np.add.at(counts, piece_ids, forward[sources] * suffix_probs)

        backward[self._word_ends] = word_counts / forward[self._word_ends]
        propagate_backward(self._last_steps)
        # Leave unreachable exits at 0, because their rescaled values could overflow.
        scales = (forward[self._exits] > 0) / forward[self._exits].sum(1, keepdims=True)
        entry_backward = backward.copy()
        for level in reversed(self._levels):
            backward[self._exits[level]] = exit_backward = (
                entry_backward[self._next_entries[level]] * scales[level]
            )
            entry_backward[self._entries[level]] = np.einsum(
                "jex,jx->je", transfers[level], exit_backward
            )
        propagate_backward(self._joint_steps)
        return counts
