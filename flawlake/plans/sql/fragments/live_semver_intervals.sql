-- The usable SEMVER intervals of live advisories, with the severity that each states.
SELECT i.*, upper(r.database_specific['severity']) AS label
FROM {{semver_intervals}} i JOIN {{live_records}} r USING (record_id)
