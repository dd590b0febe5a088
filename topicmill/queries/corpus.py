"""Jobs that normalize raw text and read and write corpus files."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.corpus import normalize
from topicmill.plans.preparation import (
    export_to_corpus,
    load_dump,
    write_corpus,
    write_extracts,
)
from topicmill.queries.inputs import raw_reviews
from topicmill.runtime import new_shared_path
from topicmill.sources.tables import read_table_repartitioned, read_table
from topicmill.sources.text_files import (
    read_numbered_lines,
    write_lines,
    write_lines_in_order,
)

EXTRACT_SIZES = {"small": 1_000, "large": 100_000}


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each review to ASCII words, adding its word count and a corpus inclusion flag."""
    return normalize(
        raw_reviews(spark, data_dir).select("review_id", "text")
    ).dropDuplicates(["review_id"])


def normalize_text_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each document's text, preserving all Unicode letters and digits."""
    return normalize(
        read_table_repartitioned(spark, data_dir, "documents").select("doc_id", "text"),
        unicode=True,
    )


def prepare_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write normalized reviews longer than 50 words to text files, then read the lines back."""
    output = output or new_shared_path(spark, "corpus")
    write_corpus(raw_reviews(spark, data_dir), output)
    return spark.read.text(output).toDF("line")


def corpus_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a small and a large deterministic sample of the prepared reviews to separate directories."""
    extracts = write_extracts(
        raw_reviews(spark, data_dir),
        EXTRACT_SIZES,
        output or new_shared_path(spark, "extracts"),
    )
    return extracts.withColumnRenamed("text", "line")


def load_review_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the JSON export into ``reviews`` and ``quarantine`` tables, and return each line's status."""
    output = output or new_shared_path(spark, "dump")
    return load_dump(
        read_table_repartitioned(spark, data_dir, "review_dump"),
        f"{output}/reviews",
        f"{output}/quarantine",
    )


def dump_to_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the JSON export files to corpus files, and count the input lines by outcome."""
    output = output or new_shared_path(spark, "dump-corpus")
    write_lines(
        read_table(spark, data_dir, "review_dump"), "payload", f"{output}/export"
    )
    return export_to_corpus(
        spark, f"{output}/export", f"{output}/corpus", f"{output}/quarantine"
    )


def read_lines_with_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus to text files in line order, then derive line numbers from the files alone."""
    output = output or new_shared_path(spark, "ordered-lines")
    write_lines_in_order(
        read_table(spark, data_dir, "corpus_lines"), "text", "line_id", output
    )
    return read_numbered_lines(spark, output)
