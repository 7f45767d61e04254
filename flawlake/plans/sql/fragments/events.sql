-- One row per element of a range's `events`.
SELECT * EXCLUDE (version_range), version_range.type AS range_type,
       generate_subscripts(version_range.events, 1) AS event_no, unnest(version_range.events) AS event
FROM {{ranges}}
