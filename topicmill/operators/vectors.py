"""Conversion, deduplication and aggregation of DataFrames of sparse vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    forall,
    get,
    lit,
    nvl,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from topicmill.functions.batches import reindex_buckets
from topicmill.functions.vectors import (
    TOTALS_BUCKET,
    VECTOR_COLUMNS,
    all_finite,
    entries,
    fingerprint,
)


def is_well_formed(dims: int) -> Column:
    """Check whether ``(dims, indices, weights)`` is a valid vector of the given dimension; never null.

    A dense vector has null indices and one weight per dimension. A sparse vector has one index per weight,
    strictly increasing and in range. Weights must be finite.
    """
    indices = col("indices")
    index_checks = transform(
        indices,
        lambda index, i: (index > nvl(get(indices, i - 1), lit(-1))) & (index < dims),
    )
    has_valid_shape = when(indices.isNull(), size("weights") == dims).otherwise(
        (size(indices) == size("weights"))
        & forall(index_checks, lambda is_valid: is_valid)
    )
    return coalesce(
        (col("dims") == dims) & all_finite(col("weights")) & has_valid_shape, lit(False)
    )


def to_sparse(
    input_df: DataFrame, values_col: str, indices_col: str | None = None
) -> DataFrame:
    """Replace a values array and its optional indices array with a sparse vector, dropping zeros."""

    def build_entry(value: Column, i: Column) -> Column:
        bucket = nvl(get(indices_col, i), i) if indices_col else i
        return struct(bucket.alias("bucket"), value.cast("double").alias("weight"))

    non_zero_entries = F.filter(
        transform(values_col, build_entry), lambda entry: entry["weight"] != 0
    )
    other_cols = [
        name for name in input_df.columns if name not in (values_col, indices_col)
    ]
    return input_df.withColumn("_entries", non_zero_entries).select(
        *other_cols,
        col("_entries.bucket").alias("buckets"),
        col("_entries.weight").alias("weights")
    )


def pack_entries(entries_df: DataFrame, group_col: str) -> DataFrame:
    """Collect ``(group_col, bucket, weight)`` rows, unique by group and bucket, into one vector per group."""
    entry = when(col("weight") != 0, struct("bucket", "weight"))
    packed_df = entries_df.groupBy(group_col).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return packed_df.select(group_col, "entries.bucket", "entries.weight").toDF(
        group_col, *VECTOR_COLUMNS
    )


def numeric_vectors(input_df: DataFrame, dims: int) -> DataFrame:
    """Convert ``(dims, indices, weights)`` rows to sparse vectors, dropping malformed rows."""
    return to_sparse(
        input_df.filter(is_well_formed(dims)).drop("dims"), "weights", "indices"
    )


def embedding_vectors(input_df: DataFrame, embedding_col: str, dims: int) -> DataFrame:
    """Convert ``embedding_col`` to sparse vectors, keeping only rows with exactly ``dims`` values, all finite."""
    return to_sparse(
        input_df.filter((size(embedding_col) == dims) & all_finite(col(embedding_col))),
        embedding_col,
    )


def buckets_in_use(vectors_df: DataFrame, max_buckets: int) -> np.ndarray | None:
    """Return the distinct buckets in ascending order, or None if there are more than ``max_buckets``."""
    distinct_buckets = (
        vectors_df.select(explode("buckets").alias("bucket"))
        .distinct()
        .limit(max_buckets + 1)
        .toArrow()
    )
    return (
        np.sort(distinct_buckets["bucket"].to_numpy())
        if distinct_buckets.num_rows <= max_buckets
        else None
    )


def compact(vectors_df: DataFrame, used_buckets: np.ndarray) -> DataFrame:
    """Replace each bucket with its index in the sorted ``used_buckets``. Distances are preserved."""
    buckets_bc = vectors_df.sparkSession.sparkContext.broadcast(used_buckets)

    @arrow_udf("array<int>")
    def reindex_udf(buckets: pa.Array) -> pa.Array:
        return reindex_buckets(buckets, buckets_bc.value)

    return vectors_df.withColumn("buckets", reindex_udf("buckets"))


def compact_dictionary(spark: SparkSession, used_buckets: np.ndarray) -> DataFrame:
    """Build a ``(position, bucket)`` lookup table that maps ``compact`` indices back to the original buckets."""
    return spark.createDataFrame(
        pa.table(
            {
                "position": np.arange(len(used_buckets), dtype=np.int32),
                "bucket": used_buckets,
            }
        )
    )


def distinct_vectors(vectors_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate vectors, adding each one's row count as ``copies`` along with any extra ``aggregates``.

    Partial aggregation deduplicates within each task first, so even a vector that makes up a third of
    the table is shuffled only once per task.
    """
    # Group by a hash first so Spark doesn't compare whole arrays when it has to sort.
    grouped = vectors_df.groupBy(xxhash64("buckets").alias("_hash"), *VECTOR_COLUMNS)
    return grouped.agg(count("*").alias("copies"), *aggregates).drop("_hash")


def summarize_copies(vectors_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Like ``distinct_vectors``, but omit the vector columns to avoid shuffling them."""
    grouped = vectors_df.groupBy(fingerprint().alias("_fingerprint"))
    return grouped.agg(count("*").alias("copies"), *aggregates).drop("_fingerprint")


def vector_sums(vectors_df: DataFrame, group_col: str) -> DataFrame:
    """Sum each group's vectors, returning ``(group_col, bucket, weight)`` for every non-zero sum."""
    sums_df = (
        vectors_df.select(group_col, entries())
        .groupBy(group_col, "bucket")
        .agg(F.sum("weight").alias("weight"))
    )
    return sums_df.filter(col("weight") != 0)


def vector_means(vectors_df: DataFrame, group_col: str) -> DataFrame:
    """Average each group's vectors, returning one ``(group_col, size, buckets, weights)`` row per group."""
    return means_from_partial_sums(
        vectors_df.select(group_col, entries(tally=True)), group_col
    )


def means_from_partial_sums(partial_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``vector_means`` from ``(*group_cols, bucket, weight)`` rows, which must include ``TOTALS_BUCKET`` rows.

    Aggregating by group and bucket distributes a large group across all tasks. Only the
    final sums, at most one per bucket, are collected into a single row.
    """
    sums_df = (
        partial_df.groupBy(*group_cols, "bucket")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") != 0)
    )
    is_totals_row = col("bucket") == TOTALS_BUCKET
    packed_df = sums_df.groupBy(*group_cols).agg(
        F.max(when(is_totals_row, col("weight"))).cast("bigint").alias("size"),
        sort_array(
            collect_list(when(~is_totals_row, struct("bucket", "weight")))
        ).alias("sums"),
    )
    means = transform("sums.weight", lambda total: total / col("size"))
    return packed_df.select(
        *group_cols, "size", col("sums.bucket").alias("buckets"), means.alias("weights")
    )
