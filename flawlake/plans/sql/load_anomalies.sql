WITH loaded AS (
    SELECT stored_day, count(*) AS n FROM vulnerabilities JOIN {{stored_days}} USING (year, month, day) GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(stored_day), max(stored_day), INTERVAL 1 DAY))::DATE AS load_date FROM loaded
), days AS (
    SELECT load_date, coalesce(n, 0) AS row_count,
           median(coalesce(n, 0)) OVER (ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline
    FROM calendar LEFT JOIN loaded ON stored_day = load_date
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing'
               WHEN baseline > 0 AND row_count > 5 * baseline THEN 'spike'
               ELSE 'normal' END AS flag
FROM days
