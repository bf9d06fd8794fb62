WITH judged AS (
    SELECT *, 'employee' AS entity, employee_id AS id, employee_key AS key FROM keyed_lines
    UNION ALL
    SELECT *, 'supplier', supplier_id, supplier_key FROM keyed_lines
), starts AS (SELECT entity, id, min(valid_from) AS first_start, max(valid_from) AS last_start FROM stored_versions GROUP BY ALL)
SELECT entity, date_trunc('month', loaded_at)::DATE AS load_month,
    CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN ordered_at IS NULL THEN 'null_time'
        WHEN first_start IS NULL THEN 'never_seen'
        WHEN key <> 0 THEN 'matched'
        WHEN ordered_at < first_start THEN 'too_early'
        WHEN ordered_at < last_start THEN 'in_gap'
        ELSE 'after_delete'
    END AS outcome,
    count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount
FROM judged LEFT JOIN starts USING (entity, id)
GROUP BY ALL
