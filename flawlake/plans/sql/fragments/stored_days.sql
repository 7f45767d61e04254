-- The stored days that are real dates.
SELECT * FROM (
    SELECT year, month, day, try_cast(concat_ws('-', year, month, day) AS DATE) AS stored_day
    FROM (SELECT year, month, day FROM vulnerabilities UNION SELECT year, month, day FROM fixed_versions)
    WHERE regexp_full_match(concat_ws('-', year, month, day), '\d{4}-\d\d-\d\d') AND year <> '0000'
)
WHERE stored_day IS NOT NULL
