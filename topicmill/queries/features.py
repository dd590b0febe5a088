"""Jobs that build the corpus vocabulary and the feature tables used for clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from topicmill.functions.text import token_buckets, tokens
from topicmill.functions.vectors import dense, entries, sq_norm
from topicmill.operators import terms
from topicmill.operators.features import (
    TextFeatures,
    document_frequencies,
    with_buckets,
    with_idf,
)
from topicmill.operators.vectors import (
    compact,
    compact_dictionary,
    is_well_formed,
    summarize_copies,
    to_sparse,
)
from topicmill.queries.inputs import (
    DOC_VECTOR_DIMS,
    corpus_lines,
    line_counts,
    line_tfidf,
)
from topicmill.runtime import materialize, new_shared_path
from topicmill.sources.sinks import write_table
from topicmill.sources.tables import read_table

AUDITED_FEATURE_COUNTS = [2**bits for bits in range(10, 21, 2)]


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's tokens and hash buckets in text order, for inspecting the clustering input."""
    lines = corpus_lines(spark, data_dir)
    text = col("text")
    return lines.select(
        "line_id", tokens(text).alias("tokens"), token_buckets(text).alias("buckets")
    )


def term_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus vocabulary: each term with its hash bucket and occurrence count."""
    return terms.term_buckets(corpus_lines(spark, data_dir))


def bucket_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the representative term and the number of distinct terms for each non-empty bucket."""
    return terms.bucket_terms(term_buckets(spark, data_dir))


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms with hash collisions for feature space sizes from 2^10 to 2^20."""
    return terms.collision_audit(term_buckets(spark, data_dir), AUDITED_FEATURE_COUNTS)


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's non-zero term frequencies, one row per bucket."""
    counts = line_counts(spark, data_dir).select("line_id", entries())
    return counts.select("line_id", "bucket", col("weight").cast("bigint").alias("tf"))


def bucket_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and smoothed IDF of each bucket."""
    return with_idf(
        materialize(document_frequencies(with_buckets(corpus_lines(spark, data_dir))))
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's non-zero TF-IDF weights, one row per bucket."""
    return line_tfidf(spark, data_dir).select("line_id", entries())


def pack_compact_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write TF-IDF ``vectors`` reindexed to drop unused buckets, plus an index-to-bucket ``dictionary``."""
    output = output or new_shared_path(spark, "compact-vectors")
    lines = corpus_lines(spark, data_dir)
    features = TextFeatures.tfidf(lines)
    write_table(compact_dictionary(spark, features.idf.buckets), f"{output}/dictionary")
    compact_vectors = compact(features.transform(lines), features.idf.buckets).select(
        "line_id",
        lit(len(features.idf.buckets)).alias("dims"),
        col("buckets").alias("indices"),
        "weights",
        sq_norm().alias("sq_norm"),
    )
    return write_table(compact_vectors, f"{output}/vectors")


def convert_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate a mix of dense and sparse vectors and return each in both representations.

    Non-zero values are written to the ``entries`` table, and malformed rows to ``quarantine``.
    """
    output = output or new_shared_path(spark, "converted-vectors")
    validated = read_table(spark, data_dir, "doc_vectors").withColumn(
        "well_formed", is_well_formed(DOC_VECTOR_DIMS)
    )
    well_formed = col("well_formed")
    vectors = to_sparse(
        validated.withColumn("weights", when(well_formed, col("weights"))),
        "weights",
        "indices",
    )
    write_table(
        validated.filter(~well_formed).drop("well_formed"), f"{output}/quarantine"
    )
    write_table(
        vectors.select("vec_id", entries()).withColumnRenamed("bucket", "position"),
        f"{output}/entries",
    )
    dense_column = when(well_formed, dense(DOC_VECTOR_DIMS)).alias("dense")
    return vectors.select(
        "vec_id",
        "well_formed",
        dense_column,
        col("buckets").alias("indices"),
        "weights",
    )


def distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest line ID, occurrence count and non-zero weight count of each distinct TF-IDF vector."""
    min_line_id = F.min("line_id").alias("line_id")
    n_buckets = F.min(size("buckets")).alias("n_buckets")
    return summarize_copies(line_tfidf(spark, data_dir), min_line_id, n_buckets).select(
        "line_id", "copies", "n_buckets"
    )
