-- The id and day of every row in both stored tables.
SELECT 'vulnerabilities' AS table_name, vulnerability_id, year, month, day FROM vulnerabilities
UNION ALL
SELECT 'fixed_versions', vulnerability_id, year, month, day FROM fixed_versions
