WITH daily AS (
    SELECT id, record_id, load_date, (summary, details, aliases, withdrawn) AS content
    FROM advisories
    WHERE id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id, load_date)
), starts AS (
    SELECT * FROM daily QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY load_date)
)
SELECT id AS vulnerability_id, (row_number() OVER by_day)::INT AS version_no, record_id,
       load_date AS valid_from, lead(load_date) OVER by_day AS valid_to
FROM starts
WINDOW by_day AS (PARTITION BY id ORDER BY load_date)
