WITH sizes AS (
    SELECT source,
           unnest(['id', 'summary', 'details', 'aliases', 'modified', 'published',
                   'database_specific', 'refs', 'affected', 'schema_version', 'severity']) AS field,
           unnest([len(id), len(summary), len(details), len(aliases), len(modified), len(published),
                   len(map_keys(database_specific)), len(refs), len(affected), len(schema_version),
                   len(severity)]) AS size
    FROM advisories
)
SELECT source, field, count(*) AS records, count(*) - count(size) AS null_records,
       count(*) FILTER (size = 0) AS empty_records, count(*) FILTER (size > 0) / count(*) AS filled_share
FROM sizes
GROUP BY ALL
