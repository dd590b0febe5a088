"""Joins, rankings and aggregates that stay parallel on very large or skewed tables."""

import itertools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    nvl2,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.runtime import MAX_LOOKUP_BYTES, materialize, get_size_limit

# A join key with at least HOT_KEY_SHARE of the rows is hot and is salted into HOT_KEY_SALTS groups.
HOT_KEY_SHARE = 1e-4
HOT_KEY_SALTS = 1024


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame (e.g. one row per cluster or run) that Spark reads without launching tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def skew_safe_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one row per key; ``how`` is left or inner.

    The lookup table is broadcast if its measured size is within the limit. Otherwise both sides are
    shuffled, and fact rows with a hot key are salted by a hash of their ``spread_by`` column.
    """
    lookup_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= get_size_limit(fact_df.sparkSession, MAX_LOOKUP_BYTES):
        return fact_df.join(broadcast(lookup_df), join_key, how)

    # The sketch returns at most 1 / HOT_KEY_SHARE keys, regardless of the data.
    freq_items_df = fact_df.select(xxhash64(join_key).alias("key")).freqItems(
        ["key"], HOT_KEY_SHARE
    )
    hot_keys_df = broadcast(
        materialize(freq_items_df.select(explode("key_freqItems").alias("_hot")))
    )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        flagged_df = input_df.withColumn("_key", xxhash64(join_key)).join(
            hot_keys_df, col("_key") == col("_hot"), "left"
        )
        return flagged_df.select(
            *input_df.columns, nvl2("_hot", lit(HOT_KEY_SALTS), lit(1)).alias("_salt")
        )

    salted_fact_df = with_salt_count(fact_df).withColumn(
        "_salt", pmod(F.hash(spread_by), "_salt")
    )
    salted_lookup_df = with_salt_count(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), col("_salt") - 1))
    )
    return salted_fact_df.join(
        salted_lookup_df.hint("merge"), [join_key, "_salt"], how
    ).drop("_salt")


def with_global_aggregates(input_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates over the whole DataFrame to every row, evaluating the input only once."""
    input_df = materialize(input_df)
    return input_df.withColumns(
        {name: input_df.agg(expr).scalar() for name, expr in aggregates.items()}
    )


def top_n_per_group(
    input_df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark limits each group to ``n`` rows per task before the shuffle, so large groups don't cause skew.
    """
    ranked_df = input_df.withColumn(
        rank_col, row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= n)


def position_in_partition() -> Column:
    """Return a row's 0-based index within its partition, which Spark stores in the low 33 bits of the row ID."""
    return monotonically_increasing_id() % (1 << 33)


def with_global_row_number(
    input_df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number over a total ordering, without moving all rows to a single partition."""
    sorted_df = input_df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), output_col: position_in_partition() + 1}
        )
    )
    return _add_partition_offsets(
        partitioned_df, output_col, partitioned_df.groupBy("_range").count()
    )


def with_running_offsets(
    input_df: DataFrame, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``offset``, the sum of the integer column ``value_col`` over all preceding rows in a total ordering."""
    partitioned_df = materialize(
        input_df.repartitionByRange(*order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    running_total = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    local_offsets_df = partitioned_df.withColumn(
        "offset", running_total - col(value_col)
    )
    return _add_partition_offsets(
        local_offsets_df, "offset", partitioned_df.groupBy("_range").sum(value_col)
    )


def _add_partition_offsets(
    partitioned_df: DataFrame, target_col: str, totals_df: DataFrame
) -> DataFrame:
    """Add the totals of all preceding partitions to ``target_col``. ``totals_df`` has one row per partition."""
    totals = dict(sorted(totals_df.collect()))
    offsets = zip(totals, itertools.accumulate(totals.values(), initial=0))
    offsets_df = broadcast(
        create_local_df(
            partitioned_df.sparkSession, offsets, "_range int, _before bigint"
        )
    )
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumn(target_col, col(target_col) + col("_before"))
        .drop("_range", "_before")
    )
