SELECT id AS vulnerability_id, ecosystem, package_name, fixed_version, count(DISTINCT service_id) AS services
FROM {{fixes}} JOIN package_inventory USING (ecosystem, package_name)
WHERE record_id IN (SELECT record_id FROM advisories WHERE id IS NOT NULL AND withdrawn IS NULL)
GROUP BY ALL
