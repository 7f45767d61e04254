WITH texts AS (
    SELECT id, regexp_extract_all(concat(summary, ' ', details), '[A-Za-z0-9]+') AS words FROM {{last_records}}
), hits AS (
    SELECT id, word, length, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT id, len(words) AS length, lower(unnest(words)) AS word FROM texts)
    WHERE word IN ('heap', 'buffer', 'overflow')
    GROUP BY id, word, length
), scores AS (
    SELECT id, sum(ln(1 + ((SELECT count(*) FROM texts) - n + 0.5) / (n + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM texts)))) AS score
    FROM hits
    GROUP BY id
)
SELECT id AS vulnerability_id, (row_number() OVER (ORDER BY round(score, 6) DESC, id))::INT AS place, score
FROM scores
QUALIFY place <= 100
