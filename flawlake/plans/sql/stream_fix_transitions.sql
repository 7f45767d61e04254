WITH fresh AS (
    SELECT record_id, id, load_date, record_id IN (SELECT record_id FROM {{fixes}}) AS has_fix
    FROM advisories a
    WHERE id IS NOT NULL AND NOT EXISTS (
        FROM advisories b WHERE b.id = a.id AND b.record_id < a.record_id AND b.load_date > a.load_date)
)
SELECT record_id, id AS vulnerability_id, load_date, lag(record_id) OVER in_order AS previous_record_id,
       if(has_fix, 'fix_added', 'fix_removed') AS transition
FROM fresh
WINDOW in_order AS (PARTITION BY id ORDER BY record_id)
QUALIFY has_fix <> lag(has_fix) OVER in_order
