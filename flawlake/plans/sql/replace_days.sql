SELECT * FROM fixed_versions
WHERE concat_ws('-', year, month, day) NOT IN (SELECT load_date::VARCHAR FROM advisories)
UNION ALL
SELECT * FROM {{flattened_fixes}}
