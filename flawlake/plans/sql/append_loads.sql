WITH appended AS (
    SELECT 'vulnerabilities' AS table_name, id, load_date FROM advisories
    UNION ALL
    SELECT 'fixed_versions', id, load_date FROM {{fixes}}
)
SELECT table_name, year, month, day, count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_after,
       count(DISTINCT vulnerability_id) AS ids_after
FROM (
    SELECT *, true AS was_stored FROM {{stored_rows}}
    UNION ALL
    SELECT table_name, id, strftime(load_date, '%Y'), strftime(load_date, '%m'), strftime(load_date, '%d'), false
    FROM appended
)
GROUP BY ALL
