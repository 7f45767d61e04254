SELECT * FROM {{flattened_fixes}}
