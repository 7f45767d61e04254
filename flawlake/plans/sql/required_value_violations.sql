SELECT record_id, field, id, count(*) AS violations
FROM (
    SELECT record_id, id, unnest([
        if(id IS NULL, 'id', NULL), if(aliases IS NULL, 'aliases', NULL), if(modified IS NULL, 'modified', NULL),
        if(affected IS NULL, 'affected', NULL), if(schema_version IS NULL, 'schema_version', NULL)]) AS field
    FROM advisories
    UNION ALL
    SELECT record_id, id, unnest([
        if(entry.package.name IS NULL, 'package.name', NULL),
        if(entry.package.ecosystem IS NULL, 'package.ecosystem', NULL)])
    FROM {{entries}} WHERE entry.package IS NOT NULL
    UNION ALL
    SELECT record_id, id, unnest([
        if(version_range.type IS NULL, 'ranges.type', NULL), if(version_range.events IS NULL, 'ranges.events', NULL)])
    FROM {{ranges}} WHERE version_range IS NOT NULL
)
WHERE field IS NOT NULL
GROUP BY ALL
