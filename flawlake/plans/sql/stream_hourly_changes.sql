SELECT source, date_trunc('hour', modified_at) AS hour_start, count(*) AS records,
       count(*) FILTER (record_id IN (SELECT record_id FROM {{fixes}})) AS with_fix,
       count(withdrawn) AS withdrawn_records
FROM {{timed_records}}
GROUP BY ALL
