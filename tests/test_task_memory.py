"""Tests that a task uses one Python worker and processes batches in bounded slices. Texts are number sequences."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import expr

from tests.support import make_vectors
from topicmill.functions.vectors import VectorSource
from topicmill.operators.estimators import fit_kmeans
from topicmill.operators.features import WORD_COUNTS, TextFeatures, hash_texts


def make_long_lines(spark):
    """Build a single batch of about a million tokens, where each line has ``id + 500`` distinct tokens."""
    text = expr("array_join(sequence(1, id + 500), ' ')")
    return spark.range(1000, numPartitions=1).withColumn("text", text)


def assert_bounded_slices(df, source):
    def compute_slice_stats(buckets, weights):
        totals = np.bincount(
            weights.value_parent_indices(), weights.flatten(), len(weights)
        )
        return pa.StructArray.from_arrays(
            [totals, np.full(len(buckets), len(buckets.flatten()))], ["total", "held"]
        )

    rows = df.select(
        "id",
        source.map(compute_slice_stats, "total double, held bigint").alias("found"),
    ).collect()
    assert [row.found.total - row.id for row in rows] == [500] * 1000
    assert max(row.found.held for row in rows) < 400_000


def test_long_texts_are_scored_in_slices(spark):
    assert_bounded_slices(make_long_lines(spark), WORD_COUNTS.source(spark))


def test_stored_vectors_are_processed_in_slices(spark):
    assert_bounded_slices(
        WORD_COUNTS.transform(make_long_lines(spark)), VectorSource.stored()
    )


def test_hashed_texts_are_scored_in_slices(spark):
    assert_bounded_slices(
        hash_texts(make_long_lines(spark)), TextFeatures(from_hashes=True).source(spark)
    )


def test_seeding_converts_each_vector_once(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    rows_read_per_fit = []
    original_fit = KMeans.fit

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_fit(*args):
        rows_before = rows_read.value
        model = original_fit(*args)
        rows_read_per_fit.append(rows_read.value - rows_before)
        return model

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    vectors = make_vectors(spark, np.diag(np.arange(1, 31)))
    assert len(fit_kmeans(vectors.mapInArrow(count_rows, vectors.schema), 2, 1)) == 2
    assert rows_read_per_fit == [30]
