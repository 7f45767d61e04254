-- The records whose `modified` is an instant.
SELECT a.*, i.utc AS modified_at FROM advisories a JOIN {{instants}} i ON a.modified = i.text
