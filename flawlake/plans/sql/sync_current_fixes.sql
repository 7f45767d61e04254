WITH earlier AS (
    SELECT DISTINCT vulnerability_id, ecosystem, package_name, fixed_version
    FROM fixed_versions
    WHERE vulnerability_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY vulnerability_id ORDER BY year DESC, month DESC, day DESC) = 1
), later AS (
    SELECT * FROM earlier WHERE vulnerability_id NOT IN (SELECT id FROM {{last_records}})
    UNION
    SELECT id, ecosystem, package_name, fixed_version FROM {{fixes}}
    WHERE record_id IN (SELECT record_id FROM {{last_records}})
)
SELECT *, 'kept' AS change FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, 'inserted' FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'deleted' FROM (FROM earlier EXCEPT FROM later)
