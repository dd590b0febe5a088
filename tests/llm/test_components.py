import random

from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows
from topicmill.llm import execution
from topicmill.llm.components import connected_components
from topicmill.operators.relational import create_local_df


def test_finds_path_and_star_components_across_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
        (501, None),
        (7, path[0]),
    ]
    rng.shuffle(edges)
    expected = [(node, 0) for node in range(1, 150)] + [
        (node, 200) for node in (*range(201, 260), 999)
    ]
    assert_same_rows(
        connected_components(create_local_df(spark, edges * 2, "a bigint, b bigint")),
        expected,
    )


def test_salted_join_distributes_skewed_key_without_losing_rows(
    spark, set_conf, monkeypatch
):
    monkeypatch.setattr(execution, "ROWS_PER_SALT", 10)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", "false")
    fact_df = spark.range(900).selectExpr("if(id < 800, 0, id) AS key", "id")
    lookup_df = spark.range(850).selectExpr("id AS key", "-id AS value")
    joined = execution.salted_join(fact_df, lookup_df, "key", "left")
    assert_same_rows(joined, fact_df.join(lookup_df, "key", "left"))
    assert (
        max(
            row_count
            for _, row_count in joined.groupBy(spark_partition_id()).count().collect()
        )
        < 500
    )
