"""DuckDB reference queries for the exact cluster membership diagnostics."""

from topicmill.queries.inputs_sql import COUNT_ASSIGNMENTS_CTE, TFIDF_ASSIGNMENTS_CTE

EXEMPLARS = f"""
WITH {TFIDF_ASSIGNMENTS_CTE}
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY round(cosine, 10) DESC, doc_id)::INT AS place,
       doc_id AS line_id, cosine, text
FROM assigned JOIN firsts USING (doc_id) JOIN docs USING (doc_id) WHERE cosine > 0 QUALIFY place <= 5
"""

OUTLIERS = f"""
WITH {COUNT_ASSIGNMENTS_CTE}, limits AS (
    SELECT cluster_id, list(sq_dist ORDER BY sq_dist)[(99 * count(*) + 99) // 100] AS threshold, sum(sq_dist) AS error
    FROM assigned GROUP BY cluster_id
)
SELECT doc_id AS line_id, cluster_id, sq_dist, threshold, sq_dist / error AS error_share
FROM assigned JOIN limits USING (cluster_id) WHERE sq_dist > 0 AND sq_dist >= threshold
"""

ASSIGNMENT_MARGINS = f"""
WITH {COUNT_ASSIGNMENTS_CTE}
SELECT doc_id AS line_id, cluster_id, lead(cluster_id) OVER nearest_first AS runner_up_id,
       if(lead(sq_dist) OVER nearest_first = 0, 0, 1 - sq_dist / lead(sq_dist) OVER nearest_first) AS margin
FROM assigned_pairs WINDOW nearest_first AS (PARTITION BY doc_id ORDER BY sq_dist, cluster_id)
QUALIFY row_number() OVER nearest_first = 1
"""

DISTINCTIVE_TERMS = f"""
WITH {COUNT_ASSIGNMENTS_CTE}, sizes AS (
    SELECT cluster_id, count(*) AS size, greatest(sum(count(*)) OVER () - count(*), 1) AS rest
    FROM assigned GROUP BY cluster_id
), held AS (
    SELECT cluster_id, term, count(DISTINCT doc_id) AS lines_in,
           (sum(count(DISTINCT doc_id)) OVER (PARTITION BY term) - lines_in)::BIGINT AS lines_out
    FROM tokens JOIN assigned USING (doc_id) WHERE term != '' GROUP BY cluster_id, term
), scored AS (
    SELECT *, lines_in * rest - lines_out * size AS margin FROM held JOIN sizes USING (cluster_id)
)
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY margin DESC, term)::INT AS term_rank,
       term, lines_in, lines_out, lines_in / size - lines_out / rest AS score
FROM scored WHERE margin > 0 QUALIFY term_rank <= 10
"""
