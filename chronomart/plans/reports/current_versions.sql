SELECT supplier_id, supplier_key, supplier_name, valid_from, count(*) OVER (PARTITION BY supplier_id) AS open_versions
FROM supplier_history
WHERE valid_to IS NULL AND supplier_id IS NOT NULL
QUALIFY supplier_key = max(supplier_key) OVER (PARTITION BY supplier_id)
