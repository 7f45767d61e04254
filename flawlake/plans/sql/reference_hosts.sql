SELECT nullif(lower(regexp_extract(trim(link.url, ' '), '^[Hh][Tt][Tt][Pp][Ss]?://([^/?#]*@)?([^/?#:@]*)', 2)), '')
           AS host,
       link.type AS ref_type, count(*) AS links, count(DISTINCT id) AS advisory_count
FROM (SELECT id, unnest(refs) AS link FROM {{last_records}})
WHERE link IS NOT NULL
GROUP BY ALL
