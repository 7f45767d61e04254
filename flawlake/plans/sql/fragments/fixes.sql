-- One row per event that names a fix.
SELECT *, event['fixed'] AS fixed_version FROM {{events}} WHERE event['fixed'] IS NOT NULL
