-- The fix table's rows for all parsed advisories.
SELECT id AS vulnerability_id, package_name, ecosystem, fixed_version, event['introduced'] AS introduced_version,
       strftime(load_date, '%Y') AS year, strftime(load_date, '%m') AS month, strftime(load_date, '%d') AS day
FROM {{fixes}}
