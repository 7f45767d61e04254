-- Each advisory's last loaded record.
SELECT * FROM advisories
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC, record_id DESC) = 1
