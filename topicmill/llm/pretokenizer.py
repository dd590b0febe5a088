r"""The byte-level BPE split pattern as a deterministic finite-state transducer, run by a parallel prefix scan.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each chunk of text defines a transition map from entry state to exit state. Only a few dozen such maps
exist, so composing two is a table lookup. The up-sweep composes chunks of 1, 2, 4, ... bytes and the
down-sweep propagates entry states, so a text of n bytes takes O(log n) array operations.
"""

from collections.abc import Callable

import numpy as np

# Byte classes. BREAK separates texts, and TAIL is a UTF-8 continuation byte.
LETTER, S_T_M_D, R_V, E, L, DIGIT, OTHER, QUOTE, SPACE, BLANK, BREAK, TAIL = KINDS = (
    range(12)
)
# States: what the current word contains so far. A blank is whitespace other than U+0020.
(
    START,
    LETTERS,
    DIGITS,
    OTHERS,
    QUOTED,
    QUOTED_R_V,
    QUOTED_L,
    ONE_SPACE,
    ONE_BLANK,
    SPACES,
    BLANKS,
) = STATES = range(11)
# Output flags: a word starts at the current character, or at the previous one.
CUT_HERE, CUT_BEFORE = 1, 2

# Sentinels for end of text and for a special token. Neither byte occurs in valid UTF-8.
END_BYTE, SPECIAL_BYTE = b"\xff", b"\xfe"

_RUN_STATE_BY_KIND = {
    **dict.fromkeys((LETTER, S_T_M_D, R_V, E, L), LETTERS),
    DIGIT: DIGITS,
    OTHER: OTHERS,
    QUOTE: OTHERS,
}
_INITIAL_STATE_BY_KIND = {
    **_RUN_STATE_BY_KIND,
    QUOTE: QUOTED,
    SPACE: ONE_SPACE,
    BLANK: ONE_BLANK,
    BREAK: START,
}
_CONTRACTIONS = {
    (QUOTED, S_T_M_D): START,
    (QUOTED, R_V): QUOTED_R_V,
    (QUOTED, L): QUOTED_L,
    (QUOTED_R_V, E): START,
    (QUOTED_L, L): START,
}
_FIXED_KINDS = {
    b"stmd": S_T_M_D,
    b"rv": R_V,
    b"e": E,
    b"l": L,
    b"'": QUOTE,
    b" ": SPACE,
    END_BYTE + SPECIAL_BYTE: BREAK,
}


def _step(state: int, kind: int) -> tuple[int, int]:
    """Return the next state and the output flags for one transition."""
    if kind == TAIL:
        return state, 0
    if (state, kind) in _CONTRACTIONS:
        return _CONTRACTIONS[state, kind], 0
    if state in (ONE_SPACE, ONE_BLANK, SPACES, BLANKS) and kind in (SPACE, BLANK):
        return SPACES if kind == SPACE else BLANKS, 0

    flags = 0
    if state == QUOTED:
        state = OTHERS
    elif state in (QUOTED_R_V, QUOTED_L):
        state, flags = LETTERS, CUT_BEFORE
    elif state in (SPACES, BLANKS) and kind != BREAK:
        state = ONE_SPACE if state == SPACES else ONE_BLANK
        flags = CUT_BEFORE
    if kind in _RUN_STATE_BY_KIND and state in (ONE_SPACE, _RUN_STATE_BY_KIND[kind]):
        return _RUN_STATE_BY_KIND[kind], flags
    return _INITIAL_STATE_BY_KIND[kind], flags | CUT_HERE


class Pretokenizer:
    """Finds word boundaries. ``split`` is the tokenizer's own splitter, used only to classify characters."""

    def __init__(self, split: Callable[[str], list]):
        self._split = split
        self._kinds_seen: dict[int, int] = {}
        fixed = {byte: kind for group, kind in _FIXED_KINDS.items() for byte in group}
        self._byte_kinds = bytes(
            fixed.get(byte, self._kind_of(byte) if byte < 128 else TAIL)
            for byte in range(256)
        )

        maps_by_kind = [
            tuple(_step(state, kind)[0] for state in STATES) for kind in KINDS
        ]
        maps = list(dict.fromkeys(maps_by_kind))
        for first in maps:
            maps.extend(
                {
                    tuple(second[state] for state in first) for second in maps_by_kind
                }.difference(maps)
            )
        map_ids = {state_map: index for index, state_map in enumerate(maps)}
        self._map_of_kind = bytes(
            map_ids[state_map] for state_map in maps_by_kind
        ).ljust(256, b"\0")
        self._composed, self._applied = np.zeros((2, 256, 256), np.uint8)
        for first in maps:
            self._applied[: len(STATES), map_ids[first]] = first
            self._composed[: len(maps), map_ids[first]] = [
                map_ids[tuple(second[s] for s in first)] for second in maps
            ]
        flags = np.zeros((16, 16), np.uint8)
        flags[: len(STATES), : len(KINDS)] = [
            [_step(state, kind)[1] for kind in KINDS] for state in STATES
        ]
        self._cuts = flags.tobytes()

    def word_starts(self, data: bytes) -> np.ndarray:
        """Return the byte offsets at which words start in UTF-8 texts. Each sentinel byte is a separate word."""
        kinds = self._kinds(data)
        states = self._entry_states(
            np.frombuffer(kinds.tobytes().translate(self._map_of_kind), np.uint8)
        )
        flags = np.frombuffer(
            (states * 16 + kinds).tobytes().translate(self._cuts), np.uint8
        )
        is_start = (flags & CUT_HERE).view(bool)
        previous = np.flatnonzero(flags >= CUT_BEFORE) - 1
        for _ in range(3):
            previous -= kinds[previous] == TAIL
        is_start[previous] = True
        return np.flatnonzero(is_start)

    def _entry_states(self, maps: np.ndarray) -> np.ndarray:
        """Compute each chunk's entry state with an exclusive prefix scan over the transition maps."""
        if len(maps) <= 1:
            return np.full(len(maps), START, np.uint8)
        pairs = np.append(maps, maps[: len(maps) % 2])
        left_states = self._entry_states(self._composed.take(pairs.view("<u2")))
        pairs[1::2] = left_states
        pairs[1::2] = self._applied.take(pairs.view("<u2"))
        pairs[::2] = left_states
        return pairs[: len(maps)]

    def _kinds(self, data: bytes) -> np.ndarray:
        kinds = np.frombuffer(bytearray(data.translate(self._byte_kinds)), np.uint8)
        values = np.frombuffer(data, np.uint8)
        non_ascii = data.translate(
            None, bytes(range(128)) + END_BYTE + SPECIAL_BYTE
        ).decode()
        code_points, inverse = np.unique(
            np.frombuffer(non_ascii.encode("utf-32-le"), "<u4"), return_inverse=True
        )
        lead_offsets = np.flatnonzero((values >= 0xC0) & (values < 0xF8))
        kinds[lead_offsets] = np.array(
            [self._kind_of(cp) for cp in code_points.tolist()], np.uint8
        )[inverse]
        return kinds

    def _kind_of(self, code_point: int) -> int:
        """Classify a code point by probing which run it extends, so both splitters use the same Unicode version."""
        if code_point not in self._kinds_seen:
            probes = {"a": LETTER, "1": DIGIT, "!": OTHER}
            matching_kinds = (
                kind
                for probe, kind in probes.items()
                if len(self._split(probe + chr(code_point))) == 1
            )
            self._kinds_seen[code_point] = next(matching_kinds, BLANK)
        return self._kinds_seen[code_point]
