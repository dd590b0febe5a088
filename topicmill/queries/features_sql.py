"""DuckDB reference queries for the feature jobs."""

from topicmill.queries.inputs_sql import DICTIONARY_CTE, FEATURES_CTE, LINES_CTE, packed

TOKENIZED_LINES = f"""
WITH {LINES_CTE}, {DICTIONARY_CTE}, listed AS (
    SELECT doc_id, list(term ORDER BY place) AS tokens, list(bucket ORDER BY place) AS buckets
    FROM tokens JOIN dictionary USING (term) GROUP BY doc_id
)
SELECT doc_id AS line_id, coalesce(tokens, []) AS tokens, coalesce(buckets, []) AS buckets
FROM docs LEFT JOIN listed USING (doc_id)
"""

TERM_BUCKETS = f"WITH {LINES_CTE}, {DICTIONARY_CTE} SELECT term, bucket, occurrences FROM dictionary"

BUCKET_TERMS = (
    f"WITH {LINES_CTE}, {DICTIONARY_CTE} SELECT bucket, term, n_terms FROM names"
)

HASH_COLLISIONS = f"""
WITH {LINES_CTE}, {DICTIONARY_CTE},
sizes AS (SELECT (1 << bits)::INT AS num_features FROM range(10, 21, 2) r(bits)),
slots AS (
    SELECT num_features, count(*) AS terms, sum(occurrences) - max(occurrences) AS hidden
    FROM (SELECT *, unnest((SELECT list(num_features) FROM sizes)) AS num_features FROM dictionary)
    GROUP BY num_features, bucket % num_features
)
SELECT num_features, coalesce(sum(terms), 0)::BIGINT AS n_terms, count(terms) AS used_slots,
       coalesce(sum(terms) FILTER (terms > 1), 0)::BIGINT AS colliding_terms,
       coalesce(sum(hidden), 0)::BIGINT AS hidden_occurrences
FROM sizes LEFT JOIN slots USING (num_features) GROUP BY num_features
"""

HASHED_COUNTS = f"WITH {LINES_CTE}, {FEATURES_CTE} SELECT doc_id AS line_id, bucket, weight::BIGINT AS tf FROM counts"

BUCKET_IDF = f"WITH {LINES_CTE}, {FEATURES_CTE} SELECT bucket, df, idf FROM idf"

TFIDF_WEIGHTS = f"WITH {LINES_CTE}, {FEATURES_CTE} SELECT doc_id AS line_id, bucket, weight FROM tfidf"

COMPACT_VECTORS = f"""
WITH {LINES_CTE}, {FEATURES_CTE},
positions AS (SELECT bucket, (row_number() OVER (ORDER BY bucket) - 1)::INT AS position FROM idf),
compact AS (SELECT doc_id, position AS bucket, weight FROM tfidf JOIN positions USING (bucket)),
{packed("compact")}
SELECT doc_id AS line_id, (SELECT count(*) FROM idf)::INT AS dims, buckets AS indices, weights,
       coalesce(list_sum(list_transform(weights, lambda w: w * w)), 0) AS sq_norm
FROM packed
"""

CONVERTED_VECTORS = """
WITH checked AS (
    SELECT vec_id, coalesce(
        dims = 32 AND len(list_filter(weights, lambda w: isfinite(w))) = len(weights) AND if(
            indices IS NULL,
            len(weights) = 32,
            len(indices) = len(weights)
                AND indices = list_sort(list_distinct(list_filter(indices, lambda i: i BETWEEN 0 AND 31)))
        ), false) AS well_formed,
        CASE WHEN NOT well_formed THEN NULL WHEN indices IS NULL THEN weights
             ELSE list_transform(range(32), lambda i: coalesce(weights[list_position(indices, i)], 0)) END AS dense
    FROM doc_vectors
)
SELECT vec_id, well_formed, dense,
       CASE WHEN well_formed THEN list_filter(range(32), lambda i: dense[i + 1] != 0)::INT[] END AS indices,
       list_filter(dense, lambda w: w != 0) AS weights
FROM checked
"""

DISTINCT_VECTORS = f"""
WITH {LINES_CTE}, {FEATURES_CTE}, {packed("tfidf")}
SELECT doc_id AS line_id, copies, len(buckets)::INT AS n_buckets FROM firsts
"""
