-- One row per element of `affected`.
SELECT record_id, id, load_date, generate_subscripts(affected, 1) AS entry_no, unnest(affected) AS entry
FROM advisories
