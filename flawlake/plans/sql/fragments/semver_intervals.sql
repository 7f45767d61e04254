-- The usable SEMVER intervals of all records, as inclusive ranges of version ranks.
SELECT * FROM (
    SELECT i.record_id, i.id, i.ecosystem, i.package_name, i.fixed,
           if(i.introduced = '0', 0, low.rank) AS low,
           CASE WHEN i.fixed IS NOT NULL THEN high.rank - 1
                WHEN i.last_affected IS NOT NULL THEN high.rank
                ELSE 9223372036854775807 END AS high
    FROM {{intervals}} i
    LEFT JOIN {{semver_ranks}} low ON low.version = i.introduced
    LEFT JOIN {{semver_ranks}} high ON high.version = coalesce(i.fixed, i.last_affected)
    WHERE i.range_type = 'SEMVER'
)
WHERE low IS NOT NULL AND high IS NOT NULL
