SELECT request_id, term, count(package_name) AS fix_rows, count(DISTINCT package_name) AS packages,
       min(package_name) AS first_package
FROM (SELECT DISTINCT request_id, term FROM lookup_requests WHERE kind = 'package')
LEFT JOIN fixed_versions ON contains(package_name, term)
GROUP BY ALL
