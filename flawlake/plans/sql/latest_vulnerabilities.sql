SELECT vulnerability_id, summary, details, modified, utc AS modified_at,
       count(*) OVER (PARTITION BY vulnerability_id) AS stored_rows
FROM vulnerabilities LEFT JOIN {{instants}} ON text = modified
WHERE vulnerability_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY vulnerability_id ORDER BY utc DESC NULLS LAST, year DESC, month DESC,
    day DESC, modified DESC NULLS LAST, summary DESC NULLS LAST, details DESC NULLS LAST)
