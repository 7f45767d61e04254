WITH contents AS (
    SELECT a.record_id, a.id, a.summary, a.details,
           coalesce(list_distinct(a.aliases), []) AS aliases, coalesce(f.fixes, []) AS fixes,
           lag(a.record_id) OVER (PARTITION BY a.id ORDER BY a.load_date, a.record_id) AS previous_record_id
    FROM advisories a
    LEFT JOIN (
        SELECT record_id, list(DISTINCT to_json([ecosystem, package_name, fixed_version])::VARCHAR) AS fixes
        FROM {{fixes}} GROUP BY ALL
    ) f USING (record_id)
    WHERE a.id IS NOT NULL
)
SELECT n.record_id, n.id AS vulnerability_id, n.previous_record_id,
       (n.summary IS DISTINCT FROM o.summary) OR (n.details IS DISTINCT FROM o.details) AS text_changed,
       (len(list_distinct(n.aliases || o.aliases)) - len(o.aliases))::INT AS aliases_added,
       (len(list_distinct(n.aliases || o.aliases)) - len(n.aliases))::INT AS aliases_removed,
       (len(list_distinct(n.fixes || o.fixes)) - len(o.fixes))::INT AS fixes_added,
       (len(list_distinct(n.fixes || o.fixes)) - len(n.fixes))::INT AS fixes_removed
FROM contents n JOIN contents o ON o.record_id = n.previous_record_id
