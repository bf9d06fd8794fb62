-- A spell starts with a version that no earlier one reaches.
WITH sound AS (SELECT * FROM stored_versions WHERE entity = 'employee' AND id IS NOT NULL AND valid_until > valid_from),
starts AS (
    SELECT DISTINCT id, valid_from AS started_at FROM sound v
    WHERE NOT EXISTS (FROM sound o WHERE o.id = v.id AND o.valid_from < v.valid_from AND o.valid_until >= v.valid_from)
), merged AS (
    SELECT v.id, started_at, nullif(max(valid_until), 'infinity') AS ended_at, count(*) AS versions
    FROM sound v ASOF JOIN starts s ON s.id = v.id AND v.valid_from >= s.started_at
    GROUP BY ALL
)
SELECT id AS employee_id, (row_number() OVER in_order)::INT AS spell_number, started_at, ended_at, versions,
    epoch_us(started_at) - epoch_us(lag(ended_at) OVER in_order) AS gap_micros
FROM merged
WINDOW in_order AS (PARTITION BY id ORDER BY started_at)
