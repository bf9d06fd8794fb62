WITH turning_points AS (
    SELECT *, if(op = 'delete', NULL, [supplier_name, credit_limit::TEXT, buyer_id::TEXT]) AS state
    FROM settled_changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY supplier_id ORDER BY changed_at)
)
SELECT row_number() OVER (ORDER BY t.changed_at, t.supplier_id) AS supplier_key,
    t.supplier_id, t.change_id, t.supplier_name, t.credit_limit, t.buyer_id,
    t.changed_at AS valid_from, later.changed_at AS valid_to, if(valid_to IS NULL, 'Y', 'N') AS current_flag
FROM turning_points t
ASOF LEFT JOIN turning_points later ON later.supplier_id = t.supplier_id AND t.changed_at < later.changed_at
WHERE t.op <> 'delete'
