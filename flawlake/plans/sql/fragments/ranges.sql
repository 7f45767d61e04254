-- One row per element of an entry's `ranges`.
SELECT record_id, id, load_date, entry_no,
       entry.package.ecosystem AS ecosystem, entry.package.name AS package_name, entry.package.purl AS purl,
       generate_subscripts(entry.ranges, 1) AS range_no, unnest(entry.ranges) AS version_range
FROM {{entries}}
