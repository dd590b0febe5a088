"""Input tables, each read from a Parquet file or directory with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.runtime import repartition_small_scan

_CHANGE_FEED_SCHEMA = (
    "change_id bigint, review_id bigint, business_id bigint, changed_at timestamp_ntz, "
    "received_at timestamp_ntz, deleted boolean, stars int, text string"
)

# Timestamps are UTC values stored as timestamp_ntz, so results don't depend on the session time zone.
SCHEMAS = {
    "reviews": (
        "review_id bigint, user_id bigint, business_id bigint, stars int, posted_at timestamp_ntz, "
        "text string, useful int, funny int, cool int"
    ),
    "review_dump": "dump_id bigint, payload string",
    "review_feed": _CHANGE_FEED_SCHEMA,
    "later_feed": _CHANGE_FEED_SCHEMA,
    "corpus_lines": "line_id bigint, text string",
    "businesses": "business_id bigint, business_name string, city string, category string",
    "doc_vectors": "vec_id bigint, dims int, indices array<int>, weights array<double>",
    "start_centroids": "cluster_id bigint, bucket int, weight double",
    "run_requests": "request_id bigint, run_mode string, num_clusters string, iterations string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, repartitioning small inputs so that expensive per-row work uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, name))
