WITH publications AS (
    SELECT vulnerability_id, min(utc)::DATE AS published_day
    FROM vulnerabilities JOIN {{instants}} ON text = published
    GROUP BY ALL
), delays AS (
    SELECT vulnerability_id, ecosystem, min(stored_day - published_day)::INT AS delay
    FROM fixed_versions JOIN {{stored_days}} USING (year, month, day) JOIN publications USING (vulnerability_id)
    GROUP BY ALL
)
SELECT ecosystem, count(*) AS advisory_count, avg(delay) AS mean_days,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days
FROM delays
GROUP BY ecosystem
