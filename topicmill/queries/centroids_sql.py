"""DuckDB reference queries for the individual k-means steps."""

from topicmill.queries.inputs_sql import (
    FEATURES_CTE,
    LINES_CTE,
    COUNT_ASSIGNMENTS_CTE,
    TFIDF_ASSIGNMENTS_CTE,
    assigned,
    packed,
    top_weights_cte,
)


def _updated_centroids_cte(entries_table: str) -> str:
    return f"""members AS (
    SELECT doc_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM assigned JOIN firsts USING (doc_id)
), moved AS (
    SELECT cluster_id, bucket, sum(weight) / any_value(size) AS weight
    FROM members JOIN {entries_table} USING (doc_id) GROUP BY cluster_id, bucket
    UNION ALL
    SELECT DISTINCT cluster_id, -1, 0 FROM members
    UNION ALL
    SELECT cluster_id, bucket, weight FROM start_centroids ANTI JOIN members USING (cluster_id)
)"""


def _vector_sums_cte(entries_table: str) -> str:
    return f"""sums AS (
    SELECT cluster_id, bucket, sum(weight) AS weight FROM assigned JOIN {entries_table} USING (doc_id) GROUP BY ALL
)"""


SAMPLED_CENTROIDS = f"""
WITH {LINES_CTE}, {FEATURES_CTE}, {packed("counts")}, drawn AS (
    SELECT doc_id, md5('42:' || text) AS draw, buckets, weights FROM packed JOIN docs USING (doc_id)
    QUALIFY row_number() OVER (PARTITION BY buckets, weights ORDER BY draw, doc_id) = 1
)
SELECT row_number() OVER (ORDER BY draw) AS cluster_id, doc_id AS line_id, buckets, weights
FROM drawn QUALIFY cluster_id <= 5
"""

CENTROID_DISTANCES = f"""
WITH {TFIDF_ASSIGNMENTS_CTE} SELECT doc_id AS line_id, cluster_id, sq_dist, sqrt(sq_dist) AS dist FROM assigned_pairs
"""

NEAREST_CENTROIDS = f"WITH {COUNT_ASSIGNMENTS_CTE} SELECT doc_id AS line_id, cluster_id, sq_dist FROM assigned"

UPDATED_CENTROIDS = f"WITH {COUNT_ASSIGNMENTS_CTE}, {_updated_centroids_cte('counts')} SELECT * FROM moved WHERE weight != 0"

REASSIGNED_LINES = f"""
WITH {TFIDF_ASSIGNMENTS_CTE}, {_updated_centroids_cte("tfidf")}, {assigned("tfidf", "moved", "again")}
SELECT doc_id AS line_id, assigned.cluster_id AS previous_id, again.cluster_id,
       assigned.cluster_id != again.cluster_id AS moved
FROM assigned JOIN again USING (doc_id)
"""

SIZES_AND_ERRORS = f"""
WITH {COUNT_ASSIGNMENTS_CTE}, totals AS (
    SELECT cluster_id, count(doc_id) AS size, coalesce(sum(sq_dist), 0) AS error, count(copies) AS distinct_size,
           coalesce(sum(sq_dist) FILTER (copies > 0), 0) AS distinct_error
    FROM clusters LEFT JOIN assigned USING (cluster_id) LEFT JOIN firsts USING (doc_id) GROUP BY cluster_id
)
SELECT cluster_id, size, error, sum(error) OVER () AS wsse,
       distinct_size, distinct_error, sum(distinct_error) OVER () AS distinct_wsse
FROM totals
"""

VECTOR_SUMS = (
    f"WITH {TFIDF_ASSIGNMENTS_CTE}, {_vector_sums_cte('tfidf')} SELECT * FROM sums"
)

TOP_BUCKETS = f"""
WITH {COUNT_ASSIGNMENTS_CTE}, {_vector_sums_cte("counts")}, {top_weights_cte("sums")}
SELECT cluster_id, term_rank, bucket, weight::BIGINT AS weight FROM top
"""

TERMS_WITH_TIES = f"""
WITH {TFIDF_ASSIGNMENTS_CTE}, {_vector_sums_cte("tfidf")}, top AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY round(weight, 8) DESC, bucket) AS place
    FROM sums JOIN names USING (bucket) QUALIFY place <= 10
), lists AS (
    SELECT cluster_id, list(term ORDER BY place) AS terms, list(weight ORDER BY place) AS weights FROM top GROUP BY ALL
)
SELECT cluster_id, coalesce(terms, []) AS terms, coalesce(weights, []) AS weights
FROM clusters LEFT JOIN lists USING (cluster_id)
"""

NESTED_REPORT = f"""
WITH {COUNT_ASSIGNMENTS_CTE}, {top_weights_cte("start_centroids")}, totals AS (
    SELECT cluster_id, row_number() OVER (ORDER BY cluster_id)::INT AS id,
           count(doc_id) AS size, coalesce(sum(sq_dist), 0) AS error
    FROM clusters LEFT JOIN (assigned JOIN firsts USING (doc_id)) USING (cluster_id) GROUP BY cluster_id
)
SELECT 'K-Means' AS algorithm, sum(error) AS wsse,
       list(struct_pack(id, size, error, terms := coalesce(terms, [])) ORDER BY id) AS clusters
FROM totals LEFT JOIN top_terms USING (cluster_id)
"""
