WITH commits AS (
    SELECT r.id, regexp_replace(lower(r.version_range.repo), '(\.git)?/*$', '') AS repository,
           nullif(f.fixed_version, '') AS hash
    FROM {{ranges}} r LEFT JOIN {{fixes}} f USING (record_id, entry_no, range_no)
    WHERE r.version_range.type = 'GIT' AND r.version_range.repo IS NOT NULL
      AND record_id IN (SELECT record_id FROM {{last_records}})
)
SELECT repository, count(DISTINCT id) AS advisory_count, count(DISTINCT id) FILTER (hash IS NOT NULL) AS fixed_count,
       count(DISTINCT hash) AS commit_count, count(DISTINCT hash) FILTER (naming > 1) AS shared_commits
FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY repository, hash) AS naming FROM commits)
GROUP BY repository
