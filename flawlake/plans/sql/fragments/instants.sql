-- Every time text that is a real instant, with its value in UTC.
SELECT text, utc FROM (
    SELECT text,
           try_cast(left(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP)
           - to_minutes(CASE WHEN text LIKE '%Z' THEN 0 ELSE
               (try_cast(text[-5:-4] AS INT) * 60 + try_cast(text[-2:] AS INT)) * if(text[-6] = '-', -1, 1) END) AS utc
    FROM (
        SELECT unnest([modified, published]) AS text FROM advisories
        UNION SELECT unnest([modified, published]) FROM vulnerabilities
    )
    WHERE text NOT LIKE '0000%' AND regexp_full_match(
        text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
)
WHERE utc IS NOT NULL
