-- Follows each supplier from run to run, carrying the stored limit along.
WITH RECURSIVE walk AS (
    SELECT supplier_id, run, next_ts, true AS drifted, run_ts AS valid_from, credit_limit
    FROM supplier_rows s
    WHERE NOT EXISTS (FROM supplier_rows p WHERE p.supplier_id = s.supplier_id AND p.run = s.run - 1)
    UNION ALL
    SELECT s.supplier_id, s.run, s.next_ts,
        coalesce(abs(s.credit_limit - w.credit_limit) > 0.1 * abs(w.credit_limit),
            s.credit_limit IS DISTINCT FROM w.credit_limit) AS moved,
        if(moved, s.run_ts, w.valid_from), if(moved, s.credit_limit, w.credit_limit)
    FROM walk w JOIN supplier_rows s ON s.supplier_id = w.supplier_id AND s.run = w.run + 1
)
SELECT row_number() OVER (ORDER BY valid_from, supplier_id) AS supplier_key, supplier_id, credit_limit, valid_from,
    arg_max_null(next_ts, run) AS valid_to, if(valid_to IS NULL, 'Y', 'N') AS current_flag
FROM walk
GROUP BY supplier_id, valid_from, credit_limit
