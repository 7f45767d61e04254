-- The number of loads is found by trying every divisor up to the least copy count.
WITH copies AS (
    SELECT 'vulnerabilities' AS table_name, year, month, day, n
    FROM (SELECT *, count(*) AS n FROM vulnerabilities GROUP BY ALL)
    UNION ALL
    SELECT 'fixed_versions', year, month, day, n FROM (SELECT *, count(*) AS n FROM fixed_versions GROUP BY ALL)
), days AS (
    SELECT table_name, year, month, day, sum(n)::BIGINT AS rows_before FROM copies GROUP BY ALL
), evidence AS (
    SELECT d.*, list(DISTINCT c.n) AS counts
    FROM days d JOIN copies c USING (year, month, day)
    WHERE c.table_name IN (d.table_name, 'vulnerabilities')
    GROUP BY ALL
), found AS (
    SELECT *, list_max(list_filter(
        generate_series(1, list_min(counts)), lambda k: list_max(list_transform(counts, lambda n: n % k)) = 0)) AS loads
    FROM evidence
)
SELECT table_name, year, month, day, loads, rows_before, rows_before // loads AS rows_after FROM found
