"""Common table expressions (CTEs) shared by the DuckDB reference queries.

A query first defines ``docs(doc_id, text, ...)``, then appends the CTEs it needs.
"""

LINES_CTE = "docs AS (SELECT line_id AS doc_id, text FROM corpus_lines)"

CLEAN_TEXT = r"trim(regexp_replace(lower(regexp_replace(text, '[^\w\s\v]+', '', 'g')), '[\s\v]+', ' ', 'g'))"

IS_LONG = f"len(string_split({CLEAN_TEXT}, ' ')) > 50"


def long_reviews_cte(condition: str = "true") -> str:
    return f"""docs AS (
    SELECT DISTINCT review_id AS doc_id, business_id, stars, posted_at, {CLEAN_TEXT} AS text
    FROM reviews WHERE {IS_LONG} AND {condition}
)"""


LONG_CHANGES_CTE = f"""docs AS (
    SELECT DISTINCT change_id AS doc_id, review_id, changed_at, received_at, {CLEAN_TEXT} AS text
    FROM review_feed WHERE NOT deleted AND {IS_LONG}
)"""

LATEST_CHANGES_CTE = """winners AS (
    SELECT * FROM review_feed
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor}::UBIGINT % 4294967296)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} | (({value}) >> {32 - bits}))"


_MURMUR3_MIXED_BLOCK = _multiply_uint32(
    _rotate_left_uint32(_multiply_uint32("block", 0xCC9E2D51), 15), 0x1B873593
)

# Matches Spark's Murmur3 with seed 42: each trailing byte is sign-extended and mixed as a block.
DICTIONARY_CTE = f"""tokens AS (
    SELECT doc_id, unnest(pieces) AS term, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, string_split(rtrim(text, ' '), ' ') AS pieces FROM docs) WHERE text = '' OR rtrim(text, ' ') != ''
), term_bytes AS (
    SELECT term, count(*) AS occurrences, strlen(term) AS n,
           list_transform(range(n), lambda i: ('0x' || substr(hex(encode(term)), 2 * i + 1, 2))::UBIGINT) AS b
    FROM tokens GROUP BY term
), term_hashes AS (
    SELECT term, occurrences,
           xor(n::UBIGINT, list_reduce(
               list_concat(
                   [42::UBIGINT],
                   list_transform(range(1, n - 2, 4),
                                  lambda i: b[i] + (b[i + 1] << 8) + (b[i + 2] << 16) + (b[i + 3] << 24)),
                   list_transform(b[n - n % 4 + 1:], lambda x: if(x < 128, x, x + 4294967040))
               ),
               lambda h, block: ({_rotate_left_uint32(f"xor(h, {_MURMUR3_MIXED_BLOCK})", 13)} * 5 + {0xE6546B64}) % 4294967296
           )) AS h0
    FROM term_bytes
), dictionary AS (
    SELECT term, occurrences,
           {_multiply_uint32("xor(h0, h0 >> 16)", 0x85EBCA6B)} AS h1,
           {_multiply_uint32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2,
           (xor(h2, h2 >> 16) % 1048576)::INT AS bucket
    FROM term_hashes
), names AS (
    SELECT bucket, first(term ORDER BY occurrences DESC, term) AS term, count(*) AS n_terms
    FROM dictionary GROUP BY bucket
)"""

FEATURES_CTE = f"""{DICTIONARY_CTE}, counts AS (
    SELECT doc_id, bucket, count(*)::DOUBLE AS weight FROM tokens JOIN dictionary USING (term) GROUP BY ALL
), idf AS (
    SELECT bucket, count(*) AS df, ln(((SELECT count(*) FROM docs) + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY bucket
), tfidf AS (
    SELECT doc_id, bucket, weight * idf AS weight FROM counts JOIN idf USING (bucket) WHERE idf != 0
)"""


def packed(entries_table: str) -> str:
    """Build the CTEs ``packed`` (one vector per document) and ``firsts`` (lowest doc_id per distinct vector)."""
    return f"""packed AS (
    SELECT doc_id,
           coalesce(list(bucket ORDER BY bucket) FILTER (bucket IS NOT NULL), []) AS buckets,
           coalesce(list(weight ORDER BY bucket) FILTER (bucket IS NOT NULL), []) AS weights
    FROM docs LEFT JOIN {entries_table} USING (doc_id) GROUP BY doc_id
), firsts AS (
    SELECT min(doc_id) AS doc_id, count(*) AS copies, buckets, weights FROM packed GROUP BY buckets, weights
)"""


def assigned(
    entries_table: str,
    centroids_table: str = "start_centroids",
    cte_name: str = "assigned",
) -> str:
    """Build the CTEs ``<cte_name>_pairs`` (all document-centroid distances) and ``<cte_name>`` (nearest centroid)."""
    return f"""{cte_name}_pairs AS (
    WITH lengths AS (
        SELECT doc_id, coalesce(sum(weight * weight), 0) AS xx FROM docs LEFT JOIN {entries_table} USING (doc_id) GROUP BY ALL
    ), radii AS (
        SELECT cluster_id, sum(weight * weight) AS cc FROM {centroids_table} GROUP BY ALL
    ), candidates AS (
        SELECT doc_id, xx, unnest((SELECT list(radii) FROM radii), recursive := true) FROM lengths
    ), dots AS (
        SELECT doc_id, cluster_id, sum(x.weight * c.weight) AS dot
        FROM {entries_table} x JOIN {centroids_table} c USING (bucket) GROUP BY ALL
    )
    SELECT doc_id, cluster_id, greatest(xx + cc - 2 * coalesce(dot, 0), 0) AS sq_dist,
           dot / nullif(sqrt(xx * cc), 0) AS cosine
    FROM candidates LEFT JOIN dots USING (doc_id, cluster_id)
), {cte_name} AS (
    SELECT * FROM {cte_name}_pairs
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(sq_dist, 8), cluster_id) = 1
)"""


def top_weights_cte(weights_table: str, by: str = "cluster_id") -> str:
    """Build the CTEs ``top`` (top ten distinct weights per group) and ``top_terms`` (their terms as a list)."""
    return f"""top AS (
    SELECT {by}, row_number() OVER (PARTITION BY {by} ORDER BY max(weight) DESC)::INT AS term_rank,
           min(bucket) AS bucket, max(weight) AS weight
    FROM {weights_table} WHERE weight > 0 GROUP BY {by}, round(weight, 8) QUALIFY term_rank <= 10
), top_terms AS (
    SELECT {by}, list(coalesce(term, '') ORDER BY term_rank) AS terms
    FROM top LEFT JOIN names USING (bucket) GROUP BY {by}
)"""


CLUSTERS_CTE = "clusters AS (SELECT DISTINCT cluster_id FROM start_centroids)"

COUNT_ASSIGNMENTS_CTE = f"{LINES_CTE}, {FEATURES_CTE}, {packed('counts')}, {assigned('counts')}, {CLUSTERS_CTE}"

TFIDF_ASSIGNMENTS_CTE = f"{LINES_CTE}, {FEATURES_CTE}, {packed('tfidf')}, {assigned('tfidf')}, {CLUSTERS_CTE}"


def _json_integer(field: str, sql_type: str) -> str:
    is_integer = f"json_type(record, '{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(record ->> '{field}' AS {sql_type}) END AS {field}"


PARSED_DUMP_CTE = rf"""records AS (
    SELECT dump_id, payload,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{{]') THEN payload::JSON END AS record
    FROM review_dump
), parsed AS (
    SELECT dump_id, payload, record IS NULL AS malformed,
           {_json_integer("review_id", "BIGINT")},
           {_json_integer("user_id", "BIGINT")},
           {_json_integer("business_id", "BIGINT")},
           {_json_integer("stars", "INT")},
           CASE WHEN regexp_full_match(record ->> 'date', '\d{{4}}-\d\d-\d\d') AND (record ->> 'date') >= '0001'
                THEN try_cast(record ->> 'date' AS DATE) END AS posted_on,
           CASE WHEN json_type(record, 'text') = 'VARCHAR' THEN record ->> 'text' END AS text
    FROM records
)"""
