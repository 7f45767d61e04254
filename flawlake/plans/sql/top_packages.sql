SELECT ecosystem, package_name,
       (row_number() OVER (PARTITION BY ecosystem ORDER BY advisory_count DESC, package_name))::INT AS place,
       advisory_count, version_count
FROM (
    SELECT ecosystem, package_name,
           count(DISTINCT vulnerability_id) AS advisory_count, count(DISTINCT fixed_version) AS version_count
    FROM fixed_versions
    WHERE ecosystem IS NOT NULL AND package_name IS NOT NULL AND vulnerability_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
