WITH incoming AS (
    SELECT s.*, coalesce(modified_at, s.run_ts) AS version_time
    FROM staged_suppliers s JOIN supplier_rows USING (run, supplier_id) WHERE run = 1
), judged AS (
    SELECT h.*,
        CASE
            WHEN h.valid_to IS NOT NULL OR h.supplier_id IS NULL THEN NULL
            WHEN i.supplier_id IS NULL THEN (SELECT min(run_ts) FROM supplier_extracts)
            WHEN i.change_hash <> h.change_hash AND version_time > h.valid_from THEN version_time
        END AS new_end
    FROM supplier_history h LEFT JOIN incoming i ON i.supplier_id = h.supplier_id
)
SELECT supplier_key, supplier_id, supplier_name, updated_at, valid_from, coalesce(new_end, valid_to) AS valid_to,
    if(new_end IS NULL, current_flag, 'N') AS current_flag
FROM judged
UNION ALL
SELECT (SELECT coalesce(max(supplier_key), 0) FROM supplier_history) + row_number() OVER (ORDER BY supplier_id),
    supplier_id, supplier_name, version_time, version_time, NULL, 'Y'
FROM incoming ANTI JOIN (FROM judged WHERE coalesce(new_end, valid_to) IS NULL) USING (supplier_id)
