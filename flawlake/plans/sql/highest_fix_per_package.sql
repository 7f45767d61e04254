SELECT ecosystem, package_name, first(version ORDER BY rank DESC NULLS LAST, version DESC) AS highest_fix,
       count(DISTINCT version) AS semver_fixes,
       count(DISTINCT fixed_version) - count(DISTINCT version) AS other_fixes
FROM fixed_versions LEFT JOIN {{semver_ranks}} ON version = fixed_version
WHERE ecosystem IS NOT NULL AND package_name IS NOT NULL
GROUP BY ALL
