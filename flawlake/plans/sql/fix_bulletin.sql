WITH fixes AS (
    SELECT vulnerability_id, ecosystem, package_name, fixed_version,
           min(stored_day) AS first_day, count(DISTINCT stored_day) AS days_listed
    FROM fixed_versions JOIN {{stored_days}} USING (year, month, day)
    WHERE vulnerability_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT max(summary) FROM vulnerabilities v
    WHERE v.vulnerability_id = f.vulnerability_id AND concat_ws('-', year, month, day) = f.first_day::VARCHAR
) AS summary
FROM fixes f
