"""DuckDB reference queries for the jobs in ``queries`` that can be expressed in SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item, width,
           unnest([array_to_string(words[p : p + width - 1], ' ') FOR p IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[p : p + width - 1], ' ') FOR p IN range(1, len(words) - width + 2)]) AS passage
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hit_words AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM passages JOIN windows USING (passage)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS met FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(met), 0) AS n_items,
       sha256(coalesce(array_to_string(met, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
           [CAST('0x' || substr(sha256(concat('42:', doc_id)), 1 + 8 * i, 8) AS BIGINT) FOR i IN range(4)] AS h
    FROM documents
),
cut AS (
    SELECT doc_id, body, n, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form,
           coalesce(array_to_string(units[1 : a], ''), '') AS prefix,
           coalesce(array_to_string(units[a + 1 : b], ''), '') AS middle,
           coalesce(array_to_string(units[b + 1 : n], ''), '') AS suffix
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form != 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, CAST(step AS INTEGER) AS step, filter_order[step] AS letter,
           '[-' || left(filter_order, step - 1) || ']' AS earlier
    FROM orders, range(1, 6) AS places(step) WHERE length(filter_order) = 5
),
docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, quality, toxic, concat(
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed
    FROM docs LEFT JOIN labels USING (doc_id)
),
outcomes AS (
    SELECT *, contains(failed, letter) AS fails, regexp_matches(failed, earlier) AS gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
),
counted AS (
    SELECT part, filter_order, step, letter,
           CAST(sum(if(NOT fails AND NOT gone, n, 0)) AS BIGINT) AS kept,
           CAST(sum(if(fails AND NOT gone, n, 0)) AS BIGINT) AS removed,
           CAST(sum(if(fails AND gone, n, 0)) AS BIGINT) AS redundant,
           CAST(sum(if(failed = letter, n, 0)) AS BIGINT) AS unique_fails,
           CAST(sum(if(fails AND NOT gone AND quality = 1, n, 0)) AS BIGINT) AS good_lost,
           CAST(sum(if(fails AND NOT gone AND toxic = 1, n, 0)) AS BIGINT) AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT * EXCLUDE (letter), CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley FROM counted
"""

# Every five hex digits of the digest encode to four Base32 characters.
ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, coalesce(html, '') AS body, sha1(body) AS digest, min(page_id) OVER (PARTITION BY body) AS original
    FROM pages
)
SELECT page_id, strlen(body) AS payload_bytes,
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                  1 + ((CAST('0x' || substr(digest, 1 + 5 * (i // 4), 5) AS BIGINT) >> (15 - 5 * (i % 4))) & 31), 1)
           FOR i IN range(32)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM hashed
"""
