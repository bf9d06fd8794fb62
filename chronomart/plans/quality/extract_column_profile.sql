WITH profiled AS (
    SELECT unnest(['supplier_name', 'tax_code', 'buyer_id', 'credit_limit', 'lead_days', 'rating', 'is_active', 'notes'])
        AS column_name
), cells AS (
    FROM (SELECT run, supplier_id, COLUMNS(* EXCLUDE (run, supplier_id))::TEXT FROM supplier_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run, supplier_id))))
)
SELECT r.run_ts, p.column_name, count(n.supplier_id) AS ids, count(n.supplier_id) - count(n.value) AS null_count,
    count(DISTINCT n.value) AS distinct_count,
    count(o.supplier_id) FILTER (o.value IS DISTINCT FROM n.value) AS edited_count
FROM supplier_runs r JOIN profiled p ON true
LEFT JOIN cells n ON n.run = r.run AND n.column_name = p.column_name
LEFT JOIN cells o ON o.run = n.run - 1 AND o.column_name = n.column_name AND o.supplier_id = n.supplier_id
GROUP BY ALL
