"""Simple DuckDB reference implementations of the queries. They read from views named after the input tables."""

EXACT_DEDUP_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY text ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM normalised
"""

URL_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
), windows AS (
    SELECT doc_id, position,
           list(word) OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM numbered
), repeated AS (
    SELECT doc_id, position FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT position + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT *, array_to_string(regexp_extract_all(line, '[^\x20\x09-\x0D]+'), ' ') AS spaced
    FROM (SELECT doc_id, source, md5(body) AS copy, count(DISTINCT body) OVER (PARTITION BY source) AS host_documents,
                 unnest(string_split(body, chr(10))) AS line
          FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), parts AS (
    SELECT source, md5(body) AS copy, [lower(word) FOR word IN words] AS lowered, len(words) // 6 AS size,
           number * size AS passed, lowered[passed + 1:passed + size] AS part
    FROM texts, range(6) AS numbers(number) WHERE len(words) >= 60
), anchors AS (
    SELECT source, copy, passed + list_position(part, word) AS opening, lowered[opening:opening + 4] AS anchor
    FROM (SELECT *, unnest([list_min(part), list_max(part)]) AS word FROM parts)
), evident AS (
    SELECT source, copy FROM (SELECT source, min(copy) AS copy FROM anchors GROUP BY source, anchor)
    GROUP BY source, copy HAVING count(*) >= 10
), compared AS (
    SELECT DISTINCT source, copy, five
    FROM (SELECT source, md5(body) AS copy,
                 unnest([lower(array_to_string(words[i:i + 4], ' '))
                         FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS five
          FROM texts t ANTI JOIN evident e ON t.source IS NOT DISTINCT FROM e.source AND md5(body) = e.copy)
), originals(host, original) AS (
    FROM evident
    UNION ALL
    SELECT source, copy
    FROM (SELECT *, copy > min(copy) OVER (PARTITION BY source, five) AS is_taken FROM compared)
    GROUP BY source, copy HAVING 100 * count(*) FILTER (is_taken) < 80 * count(*)
), judged AS (
    SELECT *, count(DISTINCT copy) OVER same_line AS sharing, count(DISTINCT original) OVER same_line AS n_originals,
           n_originals > 10 OR (n_originals > 5 AND 100 * sharing > 5 * host_documents) AS removed
    FROM lines LEFT JOIN originals ON source IS NOT DISTINCT FROM host AND copy = original
    WINDOW same_line AS (PARTITION BY source, lower(spaced))
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS doubled, count(*) FILTER (removed) AS lost,
           sum(length(spaced)) AS chars, coalesce(sum(length(spaced)) FILTER (NOT removed), 0) AS left_chars
    FROM judged GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(doubled, 0) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           coalesce(lost, 0) AS n_removed_lines,
           n_removed_lines > 0 AND (left_chars < 40 OR 100 * left_chars < 20 * chars) AS depleted
    FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN by_lines USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, depleted), NOT base_failed AND NOT depleted AS kept, n_removed_lines, depleted
FROM measured
"""
