SELECT record_id, entry_no::INT AS entry_no, range_no::INT AS range_no, event_no::INT AS event_no,
       unnest(map_keys(event)) AS event_kind, unnest(map_values(event)) AS event_value,
       id AS vulnerability_id, package_name, range_type
FROM {{events}}
