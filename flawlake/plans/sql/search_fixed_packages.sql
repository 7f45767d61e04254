SELECT vulnerability_id, package_name, ecosystem, fixed_version FROM fixed_versions WHERE package_name LIKE '%golang%'
