WITH names AS (
    SELECT id, id AS name, 'id' AS matched_by FROM {{last_records}}
    UNION ALL
    SELECT id, unnest(aliases), 'alias' FROM {{last_records}}
)
SELECT request_id, count(DISTINCT id) AS matches, first(id ORDER BY matched_by DESC, id) AS vulnerability_id,
       max(matched_by) AS matched_by
FROM lookup_requests
LEFT JOIN (FROM names WHERE trim(name, ' ') <> '')
    ON translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(trim(term, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE kind = 'advisory'
GROUP BY request_id
