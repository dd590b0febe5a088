"""Read and write the cluster report as a single JSON file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, to_json

from topicmill.sources.filesystem import FileSystem

REPORT_SCHEMA = "algorithm string, WSSE double, clusters array<struct<id:int, size:bigint, error:double, terms:array<string>>>"


def report_to_json() -> Column:
    """Serialize the ``nest_report`` row as a newline-terminated JSON string."""
    return concat(
        to_json(struct("algorithm", col("wsse").alias("WSSE"), "clusters")), lit("\n")
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write a nested report as one JSON object, overwriting any existing file."""
    FileSystem(report.sparkSession).write_text(
        path, report.select(report_to_json()).first()[0]
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file as one row of ``(algorithm, wsse, clusters)``."""
    return (
        spark.read.schema(REPORT_SCHEMA)
        .json(path, mode="FAILFAST")
        .toDF("algorithm", "wsse", "clusters")
    )
