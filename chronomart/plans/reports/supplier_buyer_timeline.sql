-- Intersects every change with every run of its buyer, and then joins up the pieces.
WITH holds AS (
    SELECT *, coalesce(lead(changed_at) OVER (PARTITION BY supplier_id ORDER BY changed_at), 'infinity') AS holds_until
    FROM settled_changes
), pieces AS (
    SELECT supplier_id, buyer_id, department, greatest(changed_at, run_ts) AS starts, least(holds_until, next_ts) AS ends
    FROM holds JOIN employee_rows ON employee_id = buyer_id
    WHERE op <> 'delete' AND starts < ends
), marked AS (
    SELECT *, lag(ends) OVER in_order IS DISTINCT FROM starts OR lag(buyer_id) OVER in_order <> buyer_id
        OR lag(department) OVER in_order IS DISTINCT FROM department AS is_first
    FROM pieces WINDOW in_order AS (PARTITION BY supplier_id ORDER BY starts)
)
SELECT supplier_id, buyer_id, department, min(starts) AS valid_from, nullif(max(ends), 'infinity') AS valid_to
FROM (SELECT *, sum(is_first::INT) OVER (PARTITION BY supplier_id ORDER BY starts) AS period FROM marked)
GROUP BY supplier_id, buyer_id, department, period
