SELECT vulnerability_id, modified, schema_version, year, month, day, NULL AS source, NULL AS withdrawn
FROM vulnerabilities
UNION ALL
SELECT id, modified, schema_version,
       strftime(load_date, '%Y'), strftime(load_date, '%m'), strftime(load_date, '%d'), source, withdrawn
FROM advisories
