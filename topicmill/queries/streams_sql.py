"""DuckDB reference queries that compute the streaming jobs' final results from the full tables."""

from topicmill.queries.inputs_sql import (
    CLEAN_TEXT,
    FEATURES_CTE,
    IS_LONG,
    COUNT_ASSIGNMENTS_CTE,
    LONG_CHANGES_CTE,
    PARSED_DUMP_CTE,
    LATEST_CHANGES_CTE,
    assigned,
)

DUMP_CORPUS = f"""
WITH {PARSED_DUMP_CTE}
SELECT review_id, {CLEAN_TEXT} AS line FROM (SELECT DISTINCT payload, review_id, text FROM parsed) WHERE {IS_LONG}
"""

DISTINCT_CLUSTER_TOTALS = f"""
WITH {COUNT_ASSIGNMENTS_CTE}
SELECT cluster_id, count(doc_id) AS size, coalesce(sum(sq_dist), 0) AS error,
       coalesce(sum(sum(sq_dist)) OVER (), 0) AS wsse
FROM clusters LEFT JOIN (assigned JOIN firsts USING (doc_id)) USING (cluster_id) GROUP BY cluster_id
"""

FEED_FREQUENCIES = (
    f"WITH {LONG_CHANGES_CTE}, {FEATURES_CTE} SELECT bucket, df, idf FROM idf"
)

CURRENT_TOPICS = f"""
WITH {LATEST_CHANGES_CTE}, {LONG_CHANGES_CTE}, {FEATURES_CTE}, {assigned("counts")}
SELECT review_id, change_id, cluster_id, sq_dist FROM winners JOIN assigned ON doc_id = change_id
"""

DAILY_TOPICS = f"""
WITH {LONG_CHANGES_CTE}, {FEATURES_CTE}, {assigned("counts")}, timed AS (
    SELECT *, received_at > changed_at + INTERVAL 24 HOUR AS is_late FROM docs JOIN assigned USING (doc_id)
)
SELECT changed_at::DATE AS event_day, cluster_id, count(*) FILTER (NOT is_late) AS n_on_time,
       count(*) FILTER (is_late) AS n_late, avg(sq_dist) FILTER (NOT is_late) AS mean_sq_dist
FROM timed GROUP BY ALL
"""
