SELECT CASE grouping(ecosystem, year, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'ecosystem' ELSE 'total' END AS level,
       ecosystem, year, month, count(*) AS fix_rows,
       count(DISTINCT vulnerability_id) AS advisory_count, count(DISTINCT package_name) AS package_count
FROM fixed_versions
GROUP BY ROLLUP (ecosystem, year, month)
HAVING count(*) > 0
