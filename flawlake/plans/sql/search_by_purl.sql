SELECT DISTINCT id AS vulnerability_id,
       if(len(parts) > 1, array_to_string(parts[:-2], '/'), NULL) AS purl_namespace,
       parts[-1] AS purl_name, fixed_version
FROM (
    SELECT *, string_split(regexp_split_to_array(purl[12:], '[@?#]')[1], '/') AS parts
    FROM {{fixes}}
    WHERE starts_with(purl, 'pkg:golang/') AND record_id IN (SELECT record_id FROM {{last_records}})
)
