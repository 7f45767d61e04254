SELECT id AS vulnerability_id, record_id, summary, modified_at, withdrawn IS NOT NULL AS is_withdrawn,
       count(*) OVER (PARTITION BY id) AS records_seen
FROM {{timed_records}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, record_id DESC) = 1
