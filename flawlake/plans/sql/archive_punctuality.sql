WITH archives AS (
    SELECT *, floor(date_diff('microsecond', (run_date + 1)::TIMESTAMP, landed_at) / 1e6) / 3600 AS hours
    FROM (
        SELECT split_part(path, '/', 2) AS source, landed_at,
               try_cast(array_to_string(string_split(path, '/')[3:5], '-') AS DATE) AS run_date
        FROM raw_archives
        WHERE regexp_full_match(path, 'raw/(Bitnami|Hex|Go|GIT)/\d{4}/\d\d/\d\d/[^/]*\.zip')
    )
), expected AS (
    SELECT unnest(['Bitnami', 'Hex', 'Go', 'GIT']) AS source, day::DATE AS run_date
    FROM (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS day FROM archives)
)
SELECT source, run_date, count(hours) AS archives, count(*) FILTER (hours > 6) AS late_archives,
       max(hours) AS hours_to_complete,
       CASE WHEN max(hours) > 6 THEN 'late' WHEN max(hours) <= 6 THEN 'on_time' ELSE 'absent' END AS status
FROM expected LEFT JOIN archives USING (source, run_date)
GROUP BY source, run_date
