SELECT service_id, count(*) AS installs, count(*) FILTER (ids > 0) AS exposed_installs, sum(ids)::BIGINT AS findings
FROM (
    SELECT p.*, count(DISTINCT e.id) AS ids
    FROM package_inventory p
    LEFT JOIN (FROM {{entries}} WHERE record_id IN (SELECT record_id FROM {{live_records}})) e
        ON e.entry.package.ecosystem = p.ecosystem AND e.entry.package.name = p.package_name
        AND list_contains(e.entry.versions, p.installed_version)
    GROUP BY ALL
)
GROUP BY service_id
