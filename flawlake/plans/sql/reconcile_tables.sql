SELECT year, month, day,
       count(*) FILTER (NOT is_fix) AS vulnerability_rows,
       count(*) FILTER (is_fix) AS fix_rows,
       count(*) FILTER (NOT is_fix AND vulnerability_id IS NULL) AS null_id_rows,
       count(DISTINCT vulnerability_id) FILTER (NOT is_fix AND NOT has_partner) AS ids_without_fix,
       count(vulnerability_id) FILTER (is_fix AND NOT has_partner) AS orphan_fix_rows
FROM (
    SELECT *, table_name = 'fixed_versions' AS is_fix,
           count(DISTINCT table_name) OVER (PARTITION BY year, month, day, vulnerability_id) = 2 AS has_partner
    FROM {{stored_rows}}
)
GROUP BY ALL
