SELECT p.service_id, p.ecosystem, p.package_name, p.installed_version,
       if(r.rank IS NULL, NULL, count(DISTINCT i.id)) AS advisory_count,
       if(r.rank IS NULL, NULL, count(DISTINCT i.id) FILTER (i.fixed IS NOT NULL)) AS fixable_count
FROM package_inventory p
LEFT JOIN {{semver_ranks}} r ON r.version = p.installed_version
LEFT JOIN {{live_semver_intervals}} i
    ON i.ecosystem = p.ecosystem AND i.package_name = p.package_name AND r.rank BETWEEN i.low AND i.high
GROUP BY p.service_id, p.ecosystem, p.package_name, p.installed_version, r.rank
