"""Streaming jobs that incrementally update the corpus and its document frequencies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, unhex
from pyspark.sql.streaming import DataStreamWriter

from topicmill.operators.corpus import prepare, prepare_changes
from topicmill.operators.features import document_frequencies, with_buckets, with_idf
from topicmill.sources.review_json import parse_reviews
from topicmill.streaming.common import (
    RunningTotalsJob,
    StreamingJob,
    deduplicate_stream,
)


class CorpusStream(StreamingJob):
    """Appends the long reviews in a stream of JSON ``payload`` lines to a corpus table.

    Identical payloads are deduplicated, and malformed ones are skipped.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        reviews = parse_reviews(stream).select(
            unhex(sha2("payload", 256)).alias("digest"), "review_id", "text"
        )
        deduplicated = deduplicate_stream(prepare(reviews), ["digest"]).select(
            "review_id", col("text").alias("line")
        )
        return deduplicated.writeStream.format("parquet").option(
            "path", f"{self.folder}/corpus"
        )

    def read(self) -> DataFrame:
        """Return ``(review_id, line)`` from all committed batches."""
        return self.spark.read.schema("review_id bigint, line string").parquet(
            f"{self.folder}/corpus"
        )


class FrequencyStream(RunningTotalsJob):
    """Computes document frequencies over the change feed, treating each long text as a document."""

    keys = ("bucket",)

    def fresh(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(prepare_changes(stream), ["change_id"])

    def totals_of(self, batch: DataFrame) -> DataFrame:
        return document_frequencies(with_buckets(batch))

    def read(self) -> DataFrame:
        """Return the current document frequencies and IDF weights as ``(bucket, df, idf)``."""
        return with_idf(self.totals())
