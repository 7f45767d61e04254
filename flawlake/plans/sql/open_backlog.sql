WITH openings AS (
    SELECT vulnerability_id, min(stored_day) AS opened_on
    FROM vulnerabilities JOIN {{stored_days}} USING (year, month, day)
    WHERE vulnerability_id IS NOT NULL
    GROUP BY ALL
), lives AS (
    SELECT vulnerability_id, opened_on, min(if(stored_day < opened_on, opened_on, stored_day)) AS closed_on
    FROM openings
    LEFT JOIN (FROM fixed_versions JOIN {{stored_days}} USING (year, month, day)) USING (vulnerability_id)
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(opened_on), max(coalesce(closed_on, opened_on)), INTERVAL 1 DAY))::DATE
        AS report_date
    FROM lives
)
SELECT report_date,
       count(*) FILTER (opened_on = report_date) AS opened,
       count(*) FILTER (closed_on = report_date) AS closed,
       count(*) FILTER (closed_on IS NULL OR closed_on > report_date) AS backlog
FROM calendar JOIN lives ON opened_on <= report_date
GROUP BY ALL
