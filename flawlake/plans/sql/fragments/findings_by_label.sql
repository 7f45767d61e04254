WITH installs AS (
    SELECT DISTINCT p.*, r.rank
    FROM package_inventory p LEFT JOIN {{semver_ranks}} r ON r.version = p.installed_version
), findings AS (
    SELECT p.service_id, p.ecosystem, p.package_name, p.installed_version, i.id, coalesce(i.label, '') AS label,
           bool_or(i.fixed IS NOT NULL) AS is_fixable
    FROM installs p
    JOIN {{live_semver_intervals}} i
        ON i.ecosystem = p.ecosystem AND i.package_name = p.package_name AND p.rank BETWEEN i.low AND i.high
    GROUP BY ALL
)
SELECT service_id, installs, unchecked_installs,
       count(id) FILTER (label = 'CRITICAL') AS critical_findings,
       count(id) FILTER (label = 'HIGH') AS high_findings,
       count(id) FILTER (label = 'MEDIUM') AS medium_findings,
       count(id) FILTER (label = 'LOW') AS low_findings,
       count(id) FILTER (label NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')) AS unrated_findings,
       count(id) FILTER (is_fixable) AS fixable_findings
FROM (SELECT service_id, count(*) AS installs, count(*) - count(rank) AS unchecked_installs FROM installs GROUP BY ALL)
LEFT JOIN findings USING (service_id)
GROUP BY ALL
