"""Helpers for Arrow list arrays, whose values are stored contiguously."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A batch of sparse vectors, as parallel list arrays of buckets and weights.
Vectors = tuple[pa.ListArray, pa.ListArray]

# Approximate number of vector entries a task buffers before reading a model from files. This exceeds the
# number of feature buckets, so reading a centroid costs less than computing the distances to it.
WINDOW_ENTRIES = 1 << 22


def extract_vectors(table: pa.Table) -> Vectors:
    return table["buckets"].combine_chunks(), table["weights"].combine_chunks()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_binary_array(list_array: pa.ListArray) -> pa.BinaryArray:
    """Encode each int32 list as a binary value, which Spark copies in bulk rather than element by element."""
    offsets = 4 * np.append(0, np.cumsum(list_array.value_lengths().to_numpy()))
    buffers = map(
        pa.py_buffer, (offsets.astype(np.int32), list_array.flatten().to_numpy())
    )
    return pa.Array.from_buffers(pa.binary(), len(list_array), [None, *buffers])


def from_bytes(binary_array: pa.Array) -> pa.ListArray:
    """Decode the output of ``to_binary_array`` back into int32 lists."""
    _, offsets, values = binary_array.cast(pa.binary()).buffers()
    offsets = (
        np.frombuffer(offsets, np.int32, len(binary_array) + 1, 4 * binary_array.offset)
        // 4
    )
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(values or b"", np.int32, offsets[-1])
    )


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reduce each row's values with ``ufunc``, returning 0 for empty rows."""
    result = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    result[non_empty] = ufunc.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty]
    )
    return result


def count_runs(ascending: pa.ListArray) -> Vectors:
    """Run-length encode sorted bucket lists into count vectors."""
    values = ascending.flatten().to_numpy()
    offsets = np.append(0, np.cumsum(ascending.value_lengths().to_numpy()))
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    lengths = np.diff(np.searchsorted(starts, offsets))
    return to_list_array(values[starts[:-1]], lengths), to_list_array(
        np.diff(starts).astype(float), lengths
    )


def locate(ascending: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning a mask of the targets found and their positions in the array."""
    positions = np.searchsorted(ascending, targets)
    found = positions < len(ascending)
    found[found] = ascending[positions[found]] == targets[found]
    return found, positions[found]


def dictionary_encode(buckets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets in a batch and each entry's index into them.

    A batch has far fewer distinct buckets than entries, so lookups are done once per bucket.
    """
    encoded = pc.dictionary_encode(buckets.flatten())
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def reindex_buckets(buckets: pa.ListArray, ascending: np.ndarray) -> pa.ListArray:
    """Replace each bucket with its index in the sorted array ``ascending``, which must contain every bucket."""
    distinct, indices = dictionary_encode(buckets)
    return to_list_array(
        np.searchsorted(ascending, distinct).astype(np.int32)[indices],
        buckets.value_lengths().to_numpy(),
    )


def windows(
    batches: Iterable[Vectors], target_entries: int = WINDOW_ENTRIES
) -> Iterator[Vectors]:
    """Merge or split consecutive batches to about ``target_entries`` entries. Each vector counts one extra entry."""
    buffer, buffer_size = [], 0
    for buckets, weights in (
        chunk for batch in batches for chunk in pieces(*batch, target_entries)
    ):
        size = len(buckets) + len(buckets.flatten())
        if buffer and buffer_size + size > target_entries:
            merged = tuple(map(pa.concat_arrays, zip(*buffer)))
            buffer = []
            buffer_size = 0
            yield merged
        buffer.append((buckets, weights))
        buffer_size += size
    if buffer:
        yield tuple(map(pa.concat_arrays, zip(*buffer)))


def pieces(
    buckets: pa.ListArray, weights: pa.ListArray, target_entries: int
) -> Iterator[Vectors]:
    """Split a batch at vector boundaries into chunks of about ``target_entries`` entries."""
    chunk_ids = np.cumsum(buckets.value_lengths().to_numpy() + 1) // target_entries
    boundaries = [
        *np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(),
        len(buckets),
    ]
    return (
        (buckets[start:end], weights[start:end])
        for start, end in zip(boundaries, boundaries[1:])
    )


def filter_entries(
    buckets: pa.ListArray, weights: pa.ListArray, mask: np.ndarray
) -> Vectors:
    """Filter each vector's entries using a boolean mask over the flattened batch."""
    indices = np.flatnonzero(mask)
    lengths = np.diff(
        indices.searchsorted(np.cumsum(buckets.value_lengths().to_numpy())), prepend=0
    )
    return to_list_array(buckets.flatten().take(indices), lengths), to_list_array(
        weights.flatten().take(indices), lengths
    )
