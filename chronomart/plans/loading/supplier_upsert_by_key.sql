SELECT supplier_id, row_id, run_ts, supplier_name, buyer_id, credit_limit, is_active
FROM supplier_rows
QUALIFY run = max(run) OVER (PARTITION BY supplier_id)
