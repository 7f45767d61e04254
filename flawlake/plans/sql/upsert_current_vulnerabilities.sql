WITH stored AS (
    SELECT vulnerability_id, summary, utc AS modified_at
    FROM vulnerabilities JOIN {{instants}} ON text = modified
    WHERE vulnerability_id IS NOT NULL
)
SELECT vulnerability_id, summary, modified_at, record_id,
       CASE WHEN vulnerability_id NOT IN (SELECT vulnerability_id FROM stored) THEN 'inserted'
            WHEN record_id IS NOT NULL THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (
    SELECT * FROM stored
    UNION ALL BY NAME
    SELECT id AS vulnerability_id, summary, modified_at, load_date, record_id FROM {{timed_records}} WHERE id IS NOT NULL
)
QUALIFY 1 = row_number() OVER (PARTITION BY vulnerability_id
    ORDER BY modified_at DESC, load_date NULLS FIRST, record_id, summary DESC NULLS LAST)
