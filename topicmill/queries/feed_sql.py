"""DuckDB reference queries for the change feed jobs, using a full recompute."""

from topicmill.queries.inputs_sql import (
    CLEAN_TEXT,
    CLUSTERS_CTE,
    FEATURES_CTE,
    IS_LONG,
    LATEST_CHANGES_CTE,
    assigned,
)

_MERGED_CTE = f"""{LATEST_CHANGES_CTE}, merged AS (
    SELECT review_id, {CLEAN_TEXT} AS line, change_id FROM (
        SELECT DISTINCT review_id, text, NULL::BIGINT AS change_id FROM reviews ANTI JOIN winners USING (review_id)
        UNION ALL
        SELECT review_id, text, change_id FROM winners WHERE NOT deleted
    ) WHERE {IS_LONG}
)"""

_BEFORE_AND_AFTER_CTE = f"""{_MERGED_CTE}, docs AS (
    SELECT 'before ' || review_id AS doc_id, review_id, false AS is_after, {CLEAN_TEXT} AS text
    FROM reviews WHERE {IS_LONG}
    UNION
    SELECT 'after ' || review_id, review_id, true, line FROM merged
), {FEATURES_CTE}"""

MERGED_CORPUS = f"WITH {_MERGED_CTE} SELECT * FROM merged"

UPDATED_IDF = f"""
WITH {_BEFORE_AND_AFTER_CTE}
SELECT bucket, count(*) FILTER (NOT is_after) AS df_before, count(*) FILTER (is_after) AS df_after,
       ln(((SELECT count(*) FROM merged) + 1) / (df_after + 1)) AS idf
FROM counts JOIN docs USING (doc_id) GROUP BY bucket
"""

REFRESHED_CLUSTERS = f"""
WITH {_BEFORE_AND_AFTER_CTE}, {assigned("counts")}, {CLUSTERS_CTE}, memberships AS (
    SELECT review_id, cluster_id, bool_or(NOT is_after) AS was_member, bool_or(is_after) AS is_member,
           sum(sq_dist) FILTER (is_after) AS sq_dist
    FROM assigned JOIN docs USING (doc_id) GROUP BY ALL
)
SELECT cluster_id, count(*) FILTER (was_member) AS size_before,
       count(*) FILTER (is_member AND NOT was_member) AS n_entered,
       count(*) FILTER (was_member AND NOT is_member) AS n_left,
       count(*) FILTER (is_member) AS size_after, coalesce(sum(sq_dist), 0) AS error_after
FROM clusters LEFT JOIN memberships USING (cluster_id) GROUP BY cluster_id
"""
