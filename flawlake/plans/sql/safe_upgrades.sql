WITH spans AS {{live_semver_intervals}}, safe AS (
    SELECT f.ecosystem, f.package_name, f.fixed, f.high + 1 AS rank
    FROM spans f
    ANTI JOIN spans i
        ON i.ecosystem = f.ecosystem AND i.package_name = f.package_name AND f.high + 1 BETWEEN i.low AND i.high
    WHERE f.fixed IS NOT NULL
)
SELECT p.ecosystem, p.package_name, p.installed_version, first(s.fixed ORDER BY s.rank, s.fixed) AS safe_version,
       count(DISTINCT p.service_id) AS services
FROM package_inventory p
JOIN {{semver_ranks}} r ON r.version = p.installed_version
SEMI JOIN spans i ON i.ecosystem = p.ecosystem AND i.package_name = p.package_name AND r.rank BETWEEN i.low AND i.high
LEFT JOIN safe s ON s.ecosystem = p.ecosystem AND s.package_name = p.package_name AND s.rank > r.rank
GROUP BY ALL
