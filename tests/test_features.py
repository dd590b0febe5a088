import math

import pytest
from pyspark.sql import functions as F

from tests import brute_force as brute
from tests.odd_tables import EDGE_CASE_LINES
from tests.support import assert_same_rows, make_lines, collect_rows
from topicmill.functions.vectors import VECTOR_COLUMNS, entries, sq_norm
from topicmill.operators import terms
from topicmill.operators.features import (
    WORD_COUNTS,
    IdfModel,
    TextFeatures,
    hashed_counts,
)
from topicmill.operators.relational import create_local_df
from topicmill.operators.vectors import distinct_vectors, summarize_copies


def test_native_and_python_term_counts_match(spark):
    lines = make_lines(spark, [*EDGE_CASE_LINES, None])
    assert collect_rows(hashed_counts(lines)) == collect_rows(
        WORD_COUNTS.source(spark).add_to(lines)
    )


def test_smaller_feature_space(spark):
    assert collect_rows(
        hashed_counts(make_lines(spark, ["a b a"]), num_features=1).select(
            *VECTOR_COLUMNS
        )
    ) == [((0,), (3.0,))]


def test_bucket_present_in_every_line_has_zero_weight(spark):
    lines = make_lines(spark, ["a", "a a", "a b", "b a a "])
    vectors = TextFeatures.tfidf(lines).transform(lines)
    expected = [((), (), 2), ((brute.bucket_of("b"),), (math.log(5 / 3),), 2)]
    assert_same_rows(distinct_vectors(vectors), expected)
    assert_same_rows(summarize_copies(vectors, F.min("line_id")), [(2, 0), (2, 2)])


def test_idf_model_round_trips_and_gives_unseen_terms_max_idf(spark):
    model = IdfModel.fit(hashed_counts(make_lines(spark, ["eati jarr", "a", " "])))
    reloaded_model = IdfModel.from_table(model.table(spark))
    tfidf_entries = reloaded_model.transform(
        hashed_counts(make_lines(spark, ["jarr new new"]))
    ).select(entries())
    assert_same_rows(
        tfidf_entries,
        [(21312, math.log(4 / 2)), (brute.bucket_of("new"), 2 * math.log(4))],
    )


def test_proportional_term_counts_normalize_to_same_unit_vector(spark):
    lines = make_lines(
        spark, ["x " + "a b b c " * repeats for repeats in (1, 3, 7, 11)] + ["x a", "x"]
    )
    vectors = TextFeatures.tfidf(lines, unit_length=True).transform(lines)
    assert_same_rows(
        distinct_vectors(vectors).select("copies", sq_norm()),
        [(4, 1.0), (1, 1.0), (1, 0.0)],
    )


@pytest.mark.parametrize(
    ("text", "name"), [("eati jarr jarr", "jarr"), ("jarr eati", "eati")]
)
def test_hash_collision_resolves_to_most_frequent_term(spark, text, name):
    assert collect_rows(
        terms.bucket_terms(terms.term_buckets(make_lines(spark, [text])))
    ) == [(21312, name, 2)]


def test_weights_within_rounding_error_are_tied(spark):
    weights = [
        (1, 9, 0.1 + 0.2),
        (1, 4, 0.3),
        (1, 7, 0.5),
        (1, 1, 0.2999),
        (1, 2, 0.0),
        (1, 3, -1.0),
    ]
    cluster_weights = create_local_df(
        spark, weights, "cluster_id bigint, bucket int, weight double"
    )
    rank_cols = ["term_rank", "bucket"]
    assert_same_rows(
        terms.top_buckets(cluster_weights).select(rank_cols), [(1, 7), (2, 4), (3, 1)]
    )
    assert_same_rows(
        terms.top_buckets(cluster_weights, n=3, keep_ties=True).select(rank_cols),
        [(1, 7), (2, 4), (3, 9)],
    )


def test_collision_audit_of_a_corpus_without_tokens(spark):
    assert collect_rows(
        terms.collision_audit(terms.term_buckets(make_lines(spark, [" "])), [16])
    ) == [(16, 0, 0, 0, 0)]
