SELECT supplier_id, supplier_name, tax_code, buyer_id, credit_limit, lead_days, rating, is_active, modified_at,
    false AS is_unknown
FROM supplier_rows
QUALIFY run = max(run) OVER (PARTITION BY supplier_id)
UNION ALL
SELECT 0, 'UNKNOWN', 'N/A', 0, NULL, 0, NULL, false, NULL, true
