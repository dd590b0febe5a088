"""Column expressions for sparse vectors.

A vector is stored as two parallel array columns: ``buckets``, in ascending order, and their non-zero ``weights``.
The zero vector is represented by two empty arrays.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    explode,
    forall,
    inline,
    lit,
    map_from_arrays,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.types import DataType

from topicmill.functions.batches import WINDOW_ENTRIES, Vectors, windows

VECTOR_COLUMNS = ("buckets", "weights")
VECTOR_FIELDS = "buckets array<int>, weights array<double>"

# Sentinel bucket appended to every vector. Aggregating it counts the vectors, including zero vectors,
# in the same pass that aggregates their real buckets.
TOTALS_BUCKET = -1

# Approximate size of a batch slice. Decoding and processing vectors takes many times their size in memory.
_SLICE_BYTES = 1 << 20


class VectorSource(NamedTuple):
    """The input columns of a Python UDF and the function that decodes a batch of them into vectors.

    Decoding inside the UDF that consumes the vectors avoids a round trip between Python and the JVM.
    """

    columns: list[Column]
    decode: Callable[..., Vectors]

    @classmethod
    def stored(cls) -> "VectorSource":
        """Create a source that reads vectors from the ``buckets`` and ``weights`` columns."""
        return cls(
            [col(name) for name in VECTOR_COLUMNS],
            lambda buckets, weights: (buckets, weights),
        )

    def map(
        self,
        func: Callable[[pa.ListArray, pa.ListArray], pa.Array],
        result_type: DataType | str,
    ) -> Column:
        """Apply ``func`` to the buckets and weights of each Arrow batch. It must return one value per vector."""
        decode = self.decode

        @arrow_udf(result_type)
        def apply_to_vectors(*batch: pa.Array) -> pa.Array:
            num_rows = max(len(batch[0]), 1)
            step = max(
                num_rows
                * _SLICE_BYTES
                // max(sum(column.nbytes for column in batch), 1),
                1,
            )
            slices = (
                [column.slice(start, step) for column in batch]
                for start in range(0, num_rows, step)
            )
            return pa.concat_arrays([func(*decode(*columns)) for columns in slices])

        return apply_to_vectors(*self.columns)

    def map_windows(
        self,
        func: Callable[[pa.ListArray, pa.ListArray], pa.Array],
        result_type: str,
        window_entries: int = WINDOW_ENTRIES,
    ) -> Column:
        """Like ``map``, but combine batches to amortize the cost when ``func`` reads model files on every call."""
        decode = self.decode

        @arrow_udf(result_type)
        def apply_to_windows(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            decoded = (
                decode(*batch) if isinstance(batch, tuple) else decode(batch)
                for batch in batches
            )
            return (func(*window) for window in windows(decoded, window_entries))

        return apply_to_windows(*self.columns)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the decoded vectors to ``df`` as the ``buckets`` and ``weights`` columns."""
        vector_struct = self.map(
            lambda *arrays: pa.StructArray.from_arrays(arrays, VECTOR_COLUMNS),
            VECTOR_FIELDS,
        )
        return with_fields(df, vector_struct, VECTOR_COLUMNS)


def with_fields(df: DataFrame, struct: Column, names: tuple[str, ...]) -> DataFrame:
    """Add or replace columns with the fields of an expensive struct expression, evaluating it exactly once.

    Spark inlines an expression into every filter on its result, but cannot do so through a generator.
    """
    exploded_df = df.withColumn("_struct", explode(array(struct)))
    return exploded_df.withColumns(
        {name: col(f"_struct.{name}") for name in names}
    ).drop("_struct")


def sq_norm(weights: Column | str = "weights") -> Column:
    """Return the squared Euclidean norm."""
    return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight * weight)


def fingerprint() -> Column:
    """Return a 128-bit hash of the vector, used to find duplicate vectors without shuffling them."""
    return F.struct(
        xxhash64("buckets", "weights").alias("high"),
        xxhash64("weights", "buckets").alias("low"),
    )


def entries(tally: bool = False) -> Column:
    """Explode a vector into one ``(bucket, weight)`` row per entry, plus ``(TOTALS_BUCKET, 1)`` if ``tally`` is set."""
    buckets = col("buckets")
    weights = col("weights")
    if tally:
        buckets = array_append(buckets, TOTALS_BUCKET)
        weights = array_append(weights, 1.0)
    return inline(arrays_zip(buckets, weights)).alias("bucket", "weight")


def dense(dims: int) -> Column:
    """Convert to a dense array of length ``dims``. Intended for numeric features, not the hashed word space."""
    weights_by_bucket = map_from_arrays(*VECTOR_COLUMNS)
    positions = sequence(lit(0), lit(dims - 1))
    return transform(
        array(weights_by_bucket),
        lambda weight_map: transform(
            positions, lambda position: coalesce(weight_map[position], lit(0.0))
        ),
    )[0]


def all_finite(values: Column) -> Column:
    """Check that an array contains no null, NaN or infinite values. Returns null for a null array."""
    return forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
