SELECT record_id, entry_no::INT AS entry_no, range_no::INT AS range_no, event_no::INT AS event_no,
       id AS vulnerability_id, package_name, range_type,
       introduced AS introduced_version, coalesce(fixed, last_affected) AS end_version,
       CASE WHEN fixed IS NOT NULL THEN 'fixed'
            WHEN last_affected IS NOT NULL THEN 'last_affected'
            ELSE 'open' END AS end_kind
FROM {{intervals}}
