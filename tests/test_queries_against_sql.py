"""Compare the values, column names and types of each SQL-expressible query with its DuckDB reference."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import assert_same_rows, run_sql
from topicmill.queries import (
    centroids,
    centroids_sql,
    corpus,
    corpus_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    quality,
    quality_sql,
    reviews,
    reviews_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    corpus.normalize_text: corpus_sql.NORMALIZED_REVIEWS,
    corpus.normalize_text_unicode: corpus_sql.NORMALIZED_DOCUMENTS,
    corpus.prepare_corpus: corpus_sql.PREPARED_CORPUS,
    corpus.corpus_extracts: corpus_sql.CORPUS_EXTRACTS,
    corpus.load_review_dump: corpus_sql.LOADED_DUMP,
    corpus.dump_to_corpus: corpus_sql.DUMP_OUTCOMES,
    corpus.read_lines_with_ids: corpus_sql.NUMBERED_LINES,
    features.tokenize_lines: features_sql.TOKENIZED_LINES,
    features.term_buckets: features_sql.TERM_BUCKETS,
    features.bucket_terms: features_sql.BUCKET_TERMS,
    features.hash_collision_audit: features_sql.HASH_COLLISIONS,
    features.hashed_tf: features_sql.HASHED_COUNTS,
    features.bucket_idf: features_sql.BUCKET_IDF,
    features.tfidf_weights: features_sql.TFIDF_WEIGHTS,
    features.pack_compact_vectors: features_sql.COMPACT_VECTORS,
    features.convert_vectors: features_sql.CONVERTED_VECTORS,
    features.distinct_vectors: features_sql.DISTINCT_VECTORS,
    centroids.sample_centroids: centroids_sql.SAMPLED_CENTROIDS,
    centroids.centroid_distances: centroids_sql.CENTROID_DISTANCES,
    centroids.assign_nearest: centroids_sql.NEAREST_CENTROIDS,
    centroids.update_centroids: centroids_sql.UPDATED_CENTROIDS,
    centroids.reassign_lines: centroids_sql.REASSIGNED_LINES,
    centroids.cluster_sizes_and_errors: centroids_sql.SIZES_AND_ERRORS,
    centroids.cluster_vector_sums: centroids_sql.VECTOR_SUMS,
    centroids.top_buckets: centroids_sql.TOP_BUCKETS,
    centroids.cluster_terms_with_ties: centroids_sql.TERMS_WITH_TIES,
    centroids.nested_cluster_report: centroids_sql.NESTED_REPORT,
    quality.cluster_exemplars: quality_sql.EXEMPLARS,
    quality.cluster_outliers: quality_sql.OUTLIERS,
    quality.assignment_margins: quality_sql.ASSIGNMENT_MARGINS,
    quality.distinctive_terms: quality_sql.DISTINCTIVE_TERMS,
    reviews.label_reviews_by_topic: reviews_sql.LABELLED_REVIEWS,
    reviews.business_topic_mix: reviews_sql.BUSINESS_TOPIC_MIX,
    reviews.cluster_category_agreement: reviews_sql.CATEGORY_AGREEMENT,
    reviews.monthly_topic_trend: reviews_sql.MONTHLY_TOPIC_TREND,
    reviews.business_top_terms: reviews_sql.BUSINESS_TOP_TERMS,
    reviews.predict_review_category: reviews_sql.PREDICTED_CATEGORIES,
    feed.merge_feed_into_corpus: feed_sql.MERGED_CORPUS,
    feed.update_idf_from_feed: feed_sql.UPDATED_IDF,
    feed.refresh_clusters_from_feed: feed_sql.REFRESHED_CLUSTERS,
    streams.stream_prepare_corpus: streams_sql.DUMP_CORPUS,
    streams.stream_cluster_totals: streams_sql.DISTINCT_CLUSTER_TOTALS,
    streams.stream_document_frequency: streams_sql.FEED_FREQUENCIES,
    streams.stream_assign_topics: streams_sql.CURRENT_TOPICS,
    streams.stream_daily_topics: streams_sql.DAILY_TOPICS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    actual = query(spark, data_dir)
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
