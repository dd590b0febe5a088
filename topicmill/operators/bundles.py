"""A vector format optimized for repeated scans: pre-indexed, with many vectors packed into each row.

Spark serializes arrays to Python element by element, and a task must then hash every bucket to index it.
With few centroids, that costs more than computing the distances. A bundle stores the indexed vectors in
binary columns, which Spark copies in bulk and tasks use without conversion.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from topicmill.functions.batches import pieces
from topicmill.functions.linalg import DenseRows, SparseRows, iter_chunks

# Target number of entries per bundle. A vector is never split across bundles.
BUNDLE_ENTRIES = 1 << 17
# Limit Arrow batches to a few bundles so Python can process one batch while Spark sends the next.
BUNDLE_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}

_BINARY_COLUMNS = ("included", "positions", "columns", "lengths", "weights")
_ARROW_SCHEMA = pa.schema(
    [("is_dense", pa.bool_()), *((name, pa.binary()) for name in _BINARY_COLUMNS)]
)
BUNDLE_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)


class Bundle(NamedTuple):
    """Indexed vectors, with one boolean mask per view marking the vectors that view includes."""

    vectors: SparseRows
    included: np.ndarray


def build_bundles(batches: Iterable[pa.RecordBatch], clusters: int) -> Iterator[Bundle]:
    """Index batches of buckets, weights and per-view flags into bundles sized for the number of ``clusters``."""
    for batch in batches:
        buckets, weights, *flags = batch.columns
        remaining_masks = np.array(
            [flag.to_numpy(zero_copy_only=False) for flag in flags]
        )
        for batch_slice in pieces(buckets, weights, BUNDLE_ENTRIES):
            for vectors in iter_chunks(*batch_slice, clusters):
                included, remaining_masks = np.hsplit(remaining_masks, [len(vectors)])
                yield Bundle(vectors, included)


def pack(bundles: Iterable[Bundle], buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Serialize each bundle to a ``BUNDLE_SCHEMA`` row. ``buckets`` must be ascending and cover all buckets in use."""
    for vectors, included in bundles:
        values = (
            isinstance(vectors, DenseRows),
            included.tobytes(),
            *vectors.packed(buckets),
        )
        yield pa.record_batch([[value] for value in values], _ARROW_SCHEMA)


def unpack(batches: Iterable[pa.RecordBatch], buckets: np.ndarray) -> Iterator[Bundle]:
    """Deserialize bundles. ``buckets`` must match the array passed to ``pack``."""
    for batch in batches:
        for is_dense, included, *arrays in zip(*batch.columns):
            rows_cls = DenseRows if is_dense.as_py() else SparseRows
            vectors = rows_cls.unpacked(
                buckets, *(array.as_buffer() for array in arrays)
            )
            yield Bundle(
                vectors,
                np.frombuffer(included.as_buffer(), bool).reshape(-1, len(vectors)),
            )
