WITH events AS (
    SELECT {'record_id': record_id, 'entry_no': entry_no::INT, 'range_no': range_no::INT} AS place, * FROM {{events}}
), pairs AS (
    SELECT place, id, range_type, unnest(map_keys(event)) AS kind, unnest(map_values(event)) AS text FROM events
), defects AS (
    SELECT place, id, 'bad_start' AS defect FROM events WHERE event_no = 1 AND event['introduced'] IS NULL
    UNION SELECT place, id, 'not_one_key' FROM events WHERE cardinality(event) IS DISTINCT FROM 1
    UNION SELECT place, id, 'empty_value' FROM pairs WHERE coalesce(text, '') = ''
    UNION SELECT place, id, 'repeated_event' FROM pairs GROUP BY place, id, kind, text HAVING count(text) > 1
    UNION SELECT place, id, 'mixed_ends' FROM events
          GROUP BY place, id HAVING count(event['fixed']) > 0 AND count(event['last_affected']) > 0
    UNION SELECT place, id, 'bad_semver' FROM pairs
          WHERE range_type = 'SEMVER' AND kind IN ('introduced', 'fixed', 'last_affected') AND text <> ''
            AND NOT (kind = 'introduced' AND text = '0') AND text NOT IN (SELECT version FROM {{semver_ranks}})
)
SELECT place.*, defect, id AS vulnerability_id FROM defects
UNION ALL
SELECT record_id, entry_no::INT, range_no::INT, 'no_events', id FROM {{ranges}}
WHERE version_range IS NOT NULL AND coalesce(len(version_range.events), 0) = 0
