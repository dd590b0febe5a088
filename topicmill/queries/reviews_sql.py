"""DuckDB reference queries for the exact (non-approximate) review jobs."""

from topicmill.queries.inputs_sql import (
    CLEAN_TEXT,
    FEATURES_CTE,
    IS_LONG,
    assigned,
    long_reviews_cte,
    top_weights_cte,
)

_BUSINESS_REVIEW_FEATURES_CTE = (
    f"{long_reviews_cte('business_id IS NOT NULL')}, {FEATURES_CTE}"
)

LABELLED_REVIEWS = f"""
WITH docs AS (
    SELECT 'line ' || line_id AS doc_id, NULL AS review_id, text FROM corpus_lines
    UNION
    SELECT 'review ' || review_id, review_id, {CLEAN_TEXT} FROM reviews WHERE {IS_LONG}
), {FEATURES_CTE}, frozen AS (
    SELECT bucket, count(*) FILTER (doc_id LIKE 'line %') AS df FROM counts GROUP BY bucket
), weighted AS (
    SELECT doc_id, bucket, weight * ln(((SELECT count(*) FROM corpus_lines) + 1) / (df + 1)) AS weight,
           if(df = 0, counts.weight, 0) AS unseen
    FROM counts JOIN frozen USING (bucket)
), {assigned("weighted")}
SELECT review_id, cluster_id, sq_dist, sum(unseen)::INT AS unseen_words
FROM docs JOIN assigned USING (doc_id) JOIN weighted USING (doc_id) WHERE review_id IS NOT NULL GROUP BY ALL
"""

BUSINESS_TOPIC_MIX = f"""
WITH {_BUSINESS_REVIEW_FEATURES_CTE}, {assigned("counts")}, mix AS (
    SELECT business_id, cluster_id, count(*) AS n_reviews FROM docs JOIN assigned USING (doc_id) GROUP BY ALL
)
SELECT business_id, cluster_id, business_name, n_reviews,
       n_reviews / sum(n_reviews) OVER (PARTITION BY business_id) AS share,
       row_number() OVER (PARTITION BY business_id ORDER BY n_reviews DESC, cluster_id) = 1 AS is_main
FROM mix LEFT JOIN businesses USING (business_id)
"""

CATEGORY_AGREEMENT = f"""
WITH {_BUSINESS_REVIEW_FEATURES_CTE}, {assigned("counts")}, cells AS (
    SELECT cluster_id, category, count(*) AS n_reviews
    FROM docs JOIN assigned USING (doc_id) JOIN businesses USING (business_id) WHERE category IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, n_reviews / sum(n_reviews) OVER () AS p,
           sum(n_reviews) OVER (PARTITION BY cluster_id) / sum(n_reviews) OVER () AS p_cluster,
           sum(n_reviews) OVER (PARTITION BY category) / sum(n_reviews) OVER () AS p_category,
           row_number() OVER (PARTITION BY cluster_id ORDER BY n_reviews DESC) = 1 AS is_largest
    FROM cells
)
SELECT cluster_id, category, n_reviews, sum(if(is_largest, p, 0)) OVER () AS purity,
       coalesce(sum(p * ln(p / p_cluster / p_category)) OVER ()
                / nullif(sum(-p * ln(p_cluster * p_category)) OVER () / 2, 0), 1) AS nmi
FROM shares
"""

MONTHLY_TOPIC_TREND = f"""
WITH {long_reviews_cte("posted_at IS NOT NULL")}, {FEATURES_CTE}, {assigned("counts")}, months AS (
    SELECT date_trunc('month', posted_at)::DATE AS month_start, cluster_id, count(*) AS n_reviews,
           avg(stars) AS mean_stars, avg(sq_dist) AS mean_sq_dist
    FROM docs JOIN assigned USING (doc_id) GROUP BY ALL
)
SELECT m.month_start, m.cluster_id, m.n_reviews,
       m.n_reviews / sum(m.n_reviews) OVER (PARTITION BY m.month_start) AS share,
       m.mean_stars, m.mean_sq_dist, m.n_reviews - coalesce(earlier.n_reviews, 0) AS growth
FROM months m LEFT JOIN months earlier
    ON earlier.cluster_id = m.cluster_id AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
"""

BUSINESS_TOP_TERMS = f"""
WITH {_BUSINESS_REVIEW_FEATURES_CTE}, sums AS (
    SELECT business_id, bucket, sum(weight) AS weight, sum(weight * weight) AS squares
    FROM docs JOIN tfidf USING (doc_id) GROUP BY ALL
), {top_weights_cte("sums", "business_id")}, errors AS (
    SELECT business_id, size, sum(squares - weight * weight / size) AS error
    FROM (SELECT business_id, count(*) AS size FROM docs GROUP BY ALL) LEFT JOIN sums USING (business_id) GROUP BY ALL
)
SELECT business_id, size, if(error >= 1e-6, error, 0) AS error, coalesce(terms, []) AS terms
FROM errors LEFT JOIN top_terms USING (business_id)
"""

PREDICTED_CATEGORIES = f"""
WITH {long_reviews_cte()}, {FEATURES_CTE}, labels AS (
    SELECT doc_id, category, count(*) OVER (PARTITION BY category) AS size
    FROM docs LEFT JOIN businesses USING (business_id)
), means AS (
    SELECT category AS cluster_id, bucket, coalesce(sum(weight), 0) / any_value(size) AS weight
    FROM labels LEFT JOIN tfidf USING (doc_id) WHERE category IS NOT NULL GROUP BY category, bucket
), {assigned("tfidf", "means")}
SELECT doc_id AS review_id, cluster_id AS category, if(sq_dist < 1e-6, 0, sq_dist) AS sq_dist
FROM labels LEFT JOIN assigned USING (doc_id) WHERE labels.category IS NULL
"""
