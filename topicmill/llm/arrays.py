"""Array views of a batch of texts, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed about this many bytes at a time, which bounds every temporary array.
SLICE_BYTES = 4 << 20

WHITE_SPACE = b" \t\n\v\f\r"
_LOWERCASE_TABLE = bytes(range(256)).lower()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid back to back, followed by their total."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start, as many as its length, back to back."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """The stretches of equal neighbours."""
    cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in zip(cuts, cuts[1:]) if end > start)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts into even runs of about ``size`` bytes. No text is split."""
    bounds = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    return iter_equal_runs(
        bounds[:-1] * max(round(bounds[-1] / size), 1) // (bounds[-1] + 1)
    )


def strings_to_buffer(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of non-null strings back to back, and the bounds of each."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def buffer_to_strings(
    data: bytes | np.ndarray, bounds: np.ndarray
) -> pa.LargeBinaryArray:
    """Cut bytes at the given bounds, without copying them."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_delimited_buffer(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Like ``bytes_of``, with fixed bytes around every text. Null counts as empty."""
    before, after, nothing = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    joined = pc.binary_join_element_wise(
        before, texts.cast(pa.large_binary()), after, nothing, null_handling="replace"
    )
    return strings_to_buffer(joined)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The runs between ASCII separators with A-Z lower-cased, and how many each text has."""
    data, bounds = to_delimited_buffer(texts, after=separators[:1])
    inside = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    words = buffer_to_strings(
        data.translate(_LOWERCASE_TABLE, separators),
        lengths_to_offsets(edges[1::2] - edges[::2]),
    )
    return words.view(pa.large_string()), np.diff(np.searchsorted(edges, bounds)) // 2


def sliding_uint64(data: bytes) -> np.ndarray:
    """The little-endian 64-bit number that starts at every byte, with zeros beyond the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
