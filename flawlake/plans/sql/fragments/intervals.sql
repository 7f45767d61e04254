-- Events are numbered by the openings before them; each number is one interval.
SELECT record_id, entry_no, range_no, id, ecosystem, package_name, range_type,
       min(event_no) AS event_no,
       max(event['introduced']) AS introduced,
       arg_min(event['fixed'], event_no) FILTER (event['fixed'] IS NOT NULL) AS fixed,
       arg_min(event['last_affected'], event_no) FILTER (event['last_affected'] IS NOT NULL) AS last_affected
FROM (
    SELECT *, count(event['introduced']) OVER (PARTITION BY record_id, entry_no, range_no ORDER BY event_no) AS opening
    FROM {{events}}
)
WHERE opening > 0
GROUP BY record_id, entry_no, range_no, id, ecosystem, package_name, range_type, opening
