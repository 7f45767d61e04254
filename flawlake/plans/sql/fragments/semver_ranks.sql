-- Every strict SemVer text in the data, ranked from 1 by precedence.
SELECT version, dense_rank() OVER (ORDER BY
    list_transform(string_split(regexp_extract(version, '^[0-9.]+'), '.'), lambda n: (length(n), n)),
    pre_release = '',
    list_transform(string_split(pre_release, '.'),
        lambda p: (NOT regexp_full_match(p, '\d+'), if(regexp_full_match(p, '\d+'), length(p), 0), p))
) AS rank
FROM (
    SELECT version, regexp_extract(version, '^[0-9.]+-([^+]*)', 1) AS pre_release
    FROM (
        SELECT fixed_version AS version FROM fixed_versions
        UNION SELECT installed_version FROM package_inventory
        UNION SELECT unnest(map_values(event)) FROM {{events}}
    )
    WHERE regexp_full_match(version, '(0|[1-9]\d*)\.(0|[1-9]\d*)\.(0|[1-9]\d*)'
        || '(-(0|[1-9]\d*|\d*[A-Za-z-][0-9A-Za-z-]*)(\.(0|[1-9]\d*|\d*[A-Za-z-][0-9A-Za-z-]*))*)?'
        || '(\+[0-9A-Za-z-]+(\.[0-9A-Za-z-]+)*)?')
)
