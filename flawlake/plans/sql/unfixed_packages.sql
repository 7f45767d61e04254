WITH named AS (
    SELECT record_id, id, entry.package.ecosystem AS ecosystem, entry.package.name AS package_name
    FROM {{entries}}
    WHERE record_id IN (SELECT record_id FROM {{live_records}})
)
SELECT ecosystem, package_name, count(DISTINCT n.id) AS advisory_count,
       count(DISTINCT n.id) FILTER (fixed_version IS NULL) AS unfixed_count,
       min(n.id) FILTER (fixed_version IS NULL) AS first_unfixed_id
FROM named n LEFT JOIN {{fixes}} USING (record_id, ecosystem, package_name)
WHERE ecosystem IS NOT NULL AND package_name IS NOT NULL
GROUP BY ALL
HAVING unfixed_count > 0
