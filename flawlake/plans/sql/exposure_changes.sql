WITH states AS (
    SELECT record_id, false AS is_now FROM advisories
    WHERE id IS NOT NULL AND load_date < DATE '2025-02-28'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC, record_id DESC) = 1 AND withdrawn IS NULL
    UNION ALL
    SELECT record_id, true FROM {{live_records}}
), findings AS (
    SELECT p.service_id, p.ecosystem, p.package_name, p.installed_version, i.id,
           bool_or(NOT is_now) AS held_then, bool_or(is_now) AS holds_now
    FROM package_inventory p
    JOIN {{semver_ranks}} r ON r.version = p.installed_version
    JOIN {{semver_intervals}} i
        ON i.ecosystem = p.ecosystem AND i.package_name = p.package_name AND r.rank BETWEEN i.low AND i.high
    JOIN states USING (record_id)
    GROUP BY ALL
)
SELECT service_id, ecosystem, package_name, installed_version,
       count(*) FILTER (NOT held_then) AS new_advisories,
       count(*) FILTER (NOT holds_now) AS cleared_advisories,
       count(*) FILTER (holds_now) AS advisory_count
FROM findings
GROUP BY ALL
HAVING bool_or(held_then <> holds_now)
