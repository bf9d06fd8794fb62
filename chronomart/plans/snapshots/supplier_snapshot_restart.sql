-- A stored open version lasts as long as the stretch of runs that continues it from the first run on.
WITH clock AS (SELECT min(run_ts) AS first_ts FROM supplier_extracts),
open_now AS (SELECT * FROM supplier_history, clock WHERE valid_to IS NULL AND supplier_id IS NOT NULL),
ends AS (
    SELECT o.supplier_key, if(v.supplier_key IS NULL, o.first_ts, v.valid_to) AS new_end
    FROM open_now o LEFT JOIN supplier_versions v
        ON v.supplier_id = o.supplier_id AND v.change_hash = o.change_hash AND v.valid_from = o.first_ts
)
SELECT supplier_key, supplier_id, supplier_name, change_hash, valid_from,
    coalesce(new_end, valid_to) AS valid_to, if(new_end IS NULL, current_flag, 'N') AS current_flag
FROM supplier_history LEFT JOIN ends USING (supplier_key)
UNION ALL
SELECT (SELECT coalesce(max(supplier_key), 0) FROM supplier_history) + row_number() OVER (ORDER BY supplier_key),
    supplier_id, supplier_name, change_hash, valid_from, valid_to, current_flag
FROM supplier_versions v ANTI JOIN open_now o
    ON v.supplier_id = o.supplier_id AND v.change_hash = o.change_hash AND v.valid_from = o.first_ts
