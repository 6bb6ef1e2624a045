"""DuckDB reference implementations of corpus queries, used to compute expected results in tests."""

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS phrase
    FROM worded JOIN sizes ON size <= len(words) AND (NOT is_item OR size = least(len(words), 10))
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows i ON d.phrase = i.phrase WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id) WHERE NOT is_item
"""
