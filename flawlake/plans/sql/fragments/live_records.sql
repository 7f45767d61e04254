-- The last records that do not withdraw their advisory.
SELECT * FROM {{last_records}} WHERE withdrawn IS NULL
