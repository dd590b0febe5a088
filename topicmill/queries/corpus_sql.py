"""DuckDB reference queries for the corpus jobs."""

from topicmill.queries.inputs_sql import (
    CLEAN_TEXT,
    IS_LONG,
    PARSED_DUMP_CTE,
    long_reviews_cte,
)

_WORD_COUNT = "if(clean_text != '', len(string_split(clean_text, ' ')), 0)::INT AS n_words, n_words > 50 AS kept"

NORMALIZED_REVIEWS = (
    f"SELECT DISTINCT review_id, {CLEAN_TEXT} AS clean_text, {_WORD_COUNT} FROM reviews"
)

# DuckDB lowercases each character independently, so apply the Unicode rules for dotted I and final sigma explicitly.
NORMALIZED_DOCUMENTS = rf"""
WITH letters AS (
    SELECT doc_id, regexp_replace(text, '[^\pL\pN_\s\v]+', '', 'g') AS text FROM documents
), lowered AS (
    SELECT doc_id, lower(replace(
        regexp_replace(text, '([\p{{Lu}}\p{{Ll}}])Σ([^\p{{Lu}}\p{{Ll}}]|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)
    )) AS text
    FROM letters
)
SELECT doc_id, trim(regexp_replace(text, '[\s\v]+', ' ', 'g')) AS clean_text, {_WORD_COUNT} FROM lowered
"""

PREPARED_CORPUS = f"WITH {long_reviews_cte()} SELECT text AS line FROM docs"

CORPUS_EXTRACTS = f"""
WITH {long_reviews_cte()},
drawn AS (SELECT doc_id AS review_id, text AS line, row_number() OVER (ORDER BY md5('42:' || doc_id)) AS n FROM docs)
SELECT 'small' AS extract_name, review_id, line FROM drawn WHERE n <= 1000
UNION ALL
SELECT 'large', review_id, line FROM drawn WHERE n <= 100000
"""

LOADED_DUMP = f"""
WITH {PARSED_DUMP_CTE}
SELECT dump_id,
       CASE WHEN malformed THEN 'malformed' WHEN review_id IS NULL THEN 'no_id'
            WHEN text IS NULL THEN 'no_text' ELSE 'ok' END AS status,
       review_id, user_id, business_id, stars, posted_on, text
FROM parsed
"""

DUMP_OUTCOMES = rf"""
WITH {PARSED_DUMP_CTE}, classified AS (
    SELECT CASE WHEN row_number() OVER (PARTITION BY payload) > 1 THEN 'repeated' WHEN malformed THEN 'malformed'
                WHEN text IS NULL THEN 'no_text' WHEN {IS_LONG} THEN 'written' ELSE 'too_short' END AS outcome,
           len(regexp_extract_all({CLEAN_TEXT}, '\w+')) AS words, payload
    FROM parsed WHERE regexp_matches(payload, '[^\s\v]')
)
SELECT outcome, count(payload) AS n_lines, coalesce(sum(words) FILTER (outcome != 'repeated'), 0)::BIGINT AS n_words
FROM (SELECT unnest(['repeated', 'malformed', 'no_text', 'too_short', 'written']) AS outcome)
LEFT JOIN classified USING (outcome) GROUP BY outcome
"""

NUMBERED_LINES = (
    "SELECT row_number() OVER (ORDER BY line_id) AS line_no, text FROM corpus_lines"
)
