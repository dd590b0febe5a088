"""Token counting and encoding with a byte-level BPE tokenizer compiled to finite-state transducers.

Two deterministic transducers run in cascade. The first (``pretokenizer``) finds word boundaries by
composing chunk state maps in a prefix scan. The second reads a word's bytes, and each of its transitions
is annotated with the number of tokens it emits. It returns to its start state after every word, so
processing is vectorized across words and their counts are combined with a prefix sum.
"""

import hashlib
import json
import os
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer

from topicmill.llm.arrays import (
    lengths_to_offsets,
    to_delimited_buffer,
    concat_ranges,
    slice_by_bytes,
    buffer_to_strings,
)
from topicmill.llm.execution import annotate, share
from topicmill.llm.pretokenizer import END_BYTE, SPECIAL_BYTE, Pretokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Byte-level vocabularies map printable bytes to themselves and all other bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_ALPHABET = [
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]

# The word terminator is another byte unused in UTF-8. Marker bytes emit sentinel ids, which ``encode`` replaces.
_FLUSH_BYTE = 0xFD
_END_ID, _SPECIAL_ID = -1, -2

# A transition is bit-packed into one integer: the offset of its emitted ids, their count and the next state.
_COUNT_SHIFT, _IDS_SHIFT = 22, 36
_STATE_MASK = (1 << _COUNT_SHIFT) - 1
_COUNT_MASK = (1 << _IDS_SHIFT - _COUNT_SHIFT) - 1
_CACHE_BITS = 21
# Batch size and word length limit for the vectorized path, in bytes. Longer words are too rare to vectorize.
_GROUP_BYTES, _LONG_WORD = 1 << 18, 256


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported_options)


class MergeTransducer:
    """Deterministic transducer that applies BPE merges to the bytes of a word.

    A state is the input suffix whose merges could still change with later bytes, and a transition
    emits the tokens that have become final. The full transducer is finite but very large, so transitions
    are compiled lazily, and the whole table is cleared once it exceeds ``max_transitions``.
    """

    def __init__(self, tokenizer: Tokenizer, max_transitions: int):
        self._merge = tokenizer.model.tokenize
        self._max_transitions = max_transitions
        self._unfinished = {
            token[:size]
            for token in tokenizer.get_vocab(False)
            for size in range(len(token))
        }
        self._forget()

    def _forget(self) -> None:
        self._pending, self._last_sizes, self._numbers = [""], [""], {"": 0}
        self._emitted = array("i")
        self._transitions = {
            END_BYTE[0]: self._emit([_END_ID], 0),
            SPECIAL_BYTE[0]: self._emit([_SPECIAL_ID], 0),
        }
        self._cached_keys = np.full(1 << _CACHE_BITS, 0xFFFFFFFF, np.uint32)
        self._cached = np.zeros(1 << _CACHE_BITS, np.int64)

    def _emit(self, ids: list[int], state: int) -> int:
        self._emitted.extend(ids)
        return (
            (len(self._emitted) - len(ids)) << _IDS_SHIFT
            | len(ids) << _COUNT_SHIFT
            | state
        )

    def _state(self, pending: str, last_sizes: str) -> int:
        """Get or create the state for ``pending``. ``last_sizes`` holds ``chr(last token length)`` per prefix."""
        state = self._numbers.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
            self._last_sizes.append(last_sizes)
        return state

    def _compile(self, state: int, byte: int) -> int:
        if byte == _FLUSH_BYTE:
            return self._emit(
                [token.id for token in self._merge(self._pending[state])], 0
            )
        pending = self._pending[state] + _ALPHABET[byte]
        tokens = self._merge(pending)
        sizes = self._last_sizes[state] + chr(len(tokens[-1].value))
        # For any continuation, a token starts at one of these offsets, and the prefix before it is merged
        # independently. The tokens common to all of those prefixes are therefore final.
        starts = {
            start
            for start in range(len(pending) + 1)
            if pending[start:] in self._unfinished
        }
        while len(starts) > 1:
            last_start = max(starts)
            starts.remove(last_start)
            starts.add(last_start - ord(sizes[last_start - 1]))
        stable_end, end = starts.pop(), len(pending)
        while end > stable_end:
            end -= len(tokens.pop().value)
        return self._emit(
            [token.id for token in tokens],
            self._state(pending[stable_end:], sizes[stable_end:]),
        )

    def _transition(self, key: int) -> int:
        if (transition := self._transitions.get(key)) is None:
            transition = self._transitions[key] = self._compile(key >> 8, key & 255)
        return transition

    def _advance(self, keys: np.ndarray) -> np.ndarray:
        """Look up a batch of transitions through a direct-mapped array cache."""
        slots = (keys * np.uint32(0x9E3779B1) >> 32 - _CACHE_BITS).astype(np.intp)
        transitions = self._cached.take(slots)
        misses = np.flatnonzero(self._cached_keys.take(slots) != keys)
        transitions[misses] = [self._transition(key) for key in keys[misses].tolist()]
        self._cached_keys[slots[misses]], self._cached[slots[misses]] = (
            keys[misses],
            transitions[misses],
        )
        return transitions

    def _walk(self, word: bytes) -> array:
        """Encode one long word byte by byte. A single such word can fill the transition table."""
        ids, state = array("i"), 0
        for byte in word:
            if len(self._transitions) > self._max_transitions:
                saved_state = self._pending[state], self._last_sizes[state]
                self._forget()
                state = self._state(*saved_state)
            transition = self._transition(state << 8 | byte)
            state = transition & _STATE_MASK
            offset = transition >> _IDS_SHIFT
            ids += self._emitted[
                offset : offset + (transition >> _COUNT_SHIFT & _COUNT_MASK)
            ]
        return ids

    def run(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each word and the concatenated token ids."""
        if len(self._transitions) > self._max_transitions:
            self._forget()
        data, offsets = to_delimited_buffer(words, after=bytes([_FLUSH_BYTE]))
        symbols = np.frombuffer(data, np.uint8)
        sizes = np.diff(offsets)
        path = np.zeros(len(data), np.int64)
        positions = offsets[:-1][sizes <= _LONG_WORD]
        states = np.zeros(len(positions), np.uint32)
        while len(positions):
            input_bytes = symbols.take(positions)
            path[positions] = transitions = self._advance(states << 8 | input_bytes)
            active = np.flatnonzero(input_bytes != _FLUSH_BYTE)
            positions = positions.take(active) + 1
            states = transitions.take(active).astype(np.uint32) & _STATE_MASK

        n_ids = path >> _COUNT_SHIFT & _COUNT_MASK
        counts = np.add.reduceat(n_ids, offsets[:-1])
        steps = np.flatnonzero(n_ids > 0)
        ids = np.frombuffer(self._emitted, np.int32).take(
            concat_ranges(path.take(steps) >> _IDS_SHIFT, n_ids.take(steps))
        )
        if len(long_indices := np.flatnonzero(sizes > _LONG_WORD)):
            long_word_ids = [
                self._walk(data[offsets[index] : offsets[index + 1]])
                for index in long_indices
            ]
            insert_positions = lengths_to_offsets(counts)[long_indices]
            counts[long_indices] = [len(word_ids) for word_ids in long_word_ids]
            ids = np.insert(
                ids,
                np.repeat(insert_positions, counts[long_indices]),
                np.concatenate(long_word_ids),
            )
        return counts, ids


class CompiledTokenizer:
    """Byte-level BPE tokenizer that produces the same ids as ``tokenizers``, without adding special tokens.

    A special token's string in a text encodes to that single token, as in the library. Nulls are treated as
    empty strings. The tokenizer file is read on the driver, so executors don't need it. ``max_transitions``
    limits each worker's transition table (about 250 bytes per entry) and does not affect results.
    """

    def __init__(self, path: str | None = None, max_transitions: int = 1 << 19):
        self._definition = Path(
            path or get_tokenizer_path(DEFAULT_TOKENIZER)
        ).read_bytes()
        spec = json.loads(self._definition)
        if not _is_plain_byte_level(spec):
            raise ValueError(
                "only byte-level BPE with the standard split pattern and no normalizer can be compiled"
            )
        self._max_transitions = min(max_transitions, _STATE_MASK // 2)
        self._special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self.vocabulary_size = (
            max([*spec["model"]["vocab"].values(), *self._special.values()]) + 1
        )

    @property
    def digest(self) -> str:
        """SHA-256 fingerprint of the tokenizer file."""
        return hashlib.sha256(self._definition).hexdigest()

    @cached_property
    def _machines(self) -> tuple[Pretokenizer, MergeTransducer]:
        tokenizer = Tokenizer.from_buffer(self._definition)
        return Pretokenizer(tokenizer.pre_tokenizer.pre_tokenize_str), MergeTransducer(
            tokenizer, self._max_transitions
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_machines"
        }

    def _words(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray, list[int]]:
        """Return the words (with an end marker after each text), per-text word offsets and matched special ids."""
        data, special_ids = to_delimited_buffer(texts, after=END_BYTE)[0], []
        if any(token in data for token in self._special):
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            )
            special_ids = [self._special[match] for match in pattern.findall(data)]
            data = pattern.sub(SPECIAL_BYTE, data)
        starts = self._machines[0].word_starts(data)
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == END_BYTE[0])
        words = buffer_to_strings(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        return words, np.append(0, np.searchsorted(starts, ends) + 1), special_ids

    def _merged(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts, ids = zip(
            *(
                self._machines[1].run(words[batch])
                for batch in slice_by_bytes(words, _GROUP_BYTES)
            )
        )
        return np.concatenate(counts), np.concatenate(ids)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Requires at least one text."""
        words, offsets, _ = self._words(texts)
        counts, _ = self._merged(words.dictionary)
        return (
            np.diff(lengths_to_offsets(counts.take(words.indices.to_numpy()))[offsets])
            - 1
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts, appending ``end_id`` to each. Return the concatenated ids and per-text counts."""
        words, offsets, special_ids = self._words(texts)
        counts, word_ids = self._merged(words.dictionary)
        indices = words.indices.to_numpy()
        ids = word_ids.take(
            concat_ranges(
                lengths_to_offsets(counts).take(indices),
                lengths := counts.take(indices),
            )
        )
        ids[ids == _SPECIAL_ID] = special_ids
        ids[ids == _END_ID] = end_id
        return ids, np.add.reduceat(lengths, offsets[:-1])


def count_tokens(docs: DataFrame, tokenizer: CompiledTokenizer) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens`` columns for each full text, without a shuffle.

    Both are 0 for null and empty texts. Duplicate rows are counted individually; empty input gives empty output.
    """
    shared_tokenizer = share(docs.sparkSession, tokenizer)
    counts_df = annotate(
        docs, lambda texts: [shared_tokenizer.value.count(texts)], "n_tokens bigint"
    )
    return counts_df.withColumn(
        "n_bytes", coalesce(octet_length("text"), lit(0)).cast("bigint")
    )
