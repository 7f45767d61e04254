SELECT 'vulnerabilities' AS table_name, vulnerability_id, summary, details, aliases, modified, published, schema_version,
       NULL AS package_name, NULL AS ecosystem, NULL AS fixed_version, NULL AS introduced_version, year, month, day
FROM (
    FROM vulnerabilities
    UNION ALL
    SELECT id, summary, details, aliases, modified, published, schema_version, '2025', '02', '28'
    FROM advisories WHERE load_date = DATE '2025-02-28'
)
UNION ALL
SELECT 'fixed_versions', vulnerability_id, NULL, NULL, NULL, NULL, NULL, NULL,
       package_name, ecosystem, fixed_version, introduced_version, year, month, day
FROM (FROM fixed_versions UNION ALL FROM {{flattened_fixes}} WHERE (year, month, day) = ('2025', '02', '28'))
