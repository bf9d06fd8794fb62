-- The stored supplier history with the staged closes applied.
SELECT * EXCLUDE (new_end) REPLACE (coalesce(new_end, valid_to) AS valid_to, if(new_end IS NULL, current_flag, 'N') AS current_flag)
FROM (
    SELECT *, (
        SELECT min(p.valid_to) FROM supplier_pending p
        WHERE h.valid_to IS NULL AND p.change_type IN ('update', 'delete') AND p.supplier_key = h.supplier_key
            AND p.supplier_id = h.supplier_id AND p.version_id = h.version_id AND p.valid_from = h.valid_from
    ) AS new_end
    FROM supplier_history h
)
