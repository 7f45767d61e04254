WITH updates AS (
    SELECT DISTINCT record_id, modified_at, entry.package.ecosystem AS ecosystem, entry.package.name AS package_name
    FROM {{entries}} JOIN {{timed_records}} USING (record_id)
    WHERE entry.package.ecosystem IS NOT NULL AND entry.package.name IS NOT NULL
), gaps AS (
    SELECT *, modified_at - lag(modified_at) OVER (PARTITION BY ecosystem, package_name ORDER BY modified_at) AS gap
    FROM updates
), bursts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY ecosystem, package_name ORDER BY modified_at) AS burst
    FROM gaps
)
SELECT ecosystem, package_name, min(modified_at) AS first_at, max(modified_at) AS last_at, count(*) AS updates
FROM bursts
GROUP BY ecosystem, package_name, burst
