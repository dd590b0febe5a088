import itertools

import pytest
from pyspark.sql.functions import col, count, least, lit, spark_partition_id

from tests.support import assert_same_rows, get_physical_plan
from topicmill.operators.relational import (
    skew_safe_join,
    with_global_row_number,
    with_running_offsets,
    create_local_df,
)
from topicmill.runtime import MAX_LOOKUP_BYTES


@pytest.fixture
def many_partitions(set_conf):
    set_conf("spark.sql.shuffle.partitions", 7)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("max_bytes", [0, 10_000], ids=["salted", "broadcast"])
def test_skew_safe_join_matches_plain_join(spark, set_conf, max_bytes, how):
    set_conf(MAX_LOOKUP_BYTES, max_bytes)
    facts_df = create_local_df(
        spark,
        enumerate([1] * 40 + [None] * 20 + list(range(10))),
        "row bigint, key int",
    )
    lookup_df = create_local_df(
        spark,
        [(1, "hot"), (2, None), (3, "cold"), (99, "unused")],
        "key int, name string",
    )
    joined_df = skew_safe_join(facts_df, lookup_df, "key", "row", how)
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (max_bytes == 0)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(
    spark, set_conf, many_partitions
):
    set_conf(MAX_LOOKUP_BYTES, 0)
    facts_df = spark.range(7000).withColumn("key", least("id", lit(5)))
    joined_df = skew_safe_join(
        facts_df,
        spark.range(9).select(col("id").alias("key"), col("id").alias("name")),
        "key",
        "id",
    )
    assert (
        max(
            row[1]
            for row in joined_df.groupBy(spark_partition_id())
            .agg(count("name"))
            .collect()
        )
        < 1500
    )


def test_row_numbers_and_offsets_continue_across_partitions(spark, many_partitions):
    amounts = [position * 7 % 11 for position in range(200)]
    df = create_local_df(
        spark, enumerate(amounts), "position int, amount bigint"
    ).repartition(5)
    numbered_df = with_global_row_number(df, ["position"], "n").drop("amount")
    assert_same_rows(numbered_df, [(position, position + 1) for position in range(200)])
    offsets_df = with_running_offsets(df, ["position"], "amount").drop("amount")
    assert_same_rows(
        offsets_df, zip(range(200), itertools.accumulate(amounts, initial=0))
    )


def test_global_row_number_handles_empty_input(spark):
    assert with_global_row_number(spark.range(0), ["id"], "n").count() == 0
