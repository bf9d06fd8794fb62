WITH logged AS (
    SELECT * FROM supplier_runs JOIN settled_changes ON changed_at <= run_ts
    QUALIFY changed_at = max(changed_at) OVER (PARTITION BY run_ts, supplier_id) AND op <> 'delete'
)
SELECT run_ts, supplier_id,
    CASE
        WHEN change_id IS NULL THEN 'only_in_extract'
        WHEN row_id IS NULL THEN 'only_in_log'
        WHEN e.supplier_name IS DISTINCT FROM l.supplier_name OR e.credit_limit IS DISTINCT FROM l.credit_limit
            OR e.buyer_id IS DISTINCT FROM l.buyer_id THEN 'values_differ'
    END AS difference,
    row_id, change_id
FROM supplier_rows e FULL JOIN logged l USING (run_ts, supplier_id)
WHERE difference IS NOT NULL
