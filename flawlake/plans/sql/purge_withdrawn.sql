SELECT table_name, year, month, day, count(id) AS deleted_rows, count(*) - count(id) AS remaining_rows
FROM {{stored_rows}}
LEFT JOIN (SELECT id FROM {{last_records}} WHERE withdrawn IS NOT NULL) ON id = vulnerability_id
GROUP BY ALL
