SELECT request_id, term, stored_day IS NOT NULL AS found, stored_day, modified, summary
FROM lookup_requests
LEFT JOIN (FROM vulnerabilities JOIN {{stored_days}} USING (year, month, day))
    ON vulnerability_id = term AND stored_day < requested_at::DATE
WHERE kind = 'advisory'
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id ORDER BY stored_day DESC, modified DESC NULLS LAST, summary DESC NULLS LAST)
